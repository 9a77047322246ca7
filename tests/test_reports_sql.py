"""Reports compared with their expected-result SQL run by DuckDB on the same tables."""

import pytest
from clickweave.plans import reports


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_top_viewed_items_brute(spark, data_root, folder):
    """Top items per category against counting the first deliveries in Python."""
    import collections
    import brute
    from clickweave.sources.tables import read_table
    root = f"{data_root}/{folder}"
    rows = read_table(spark, root, "event_messages").collect()
    counts = collections.Counter()
    for _, _, data in brute.first_deliveries([(r.seq, r.message_id, r.data) for r in rows]):
        obj = brute.load_object(data)
        if not obj or obj.get("event") != "view_item":
            continue
        ec = obj.get("ecommerce") if isinstance(obj.get("ecommerce"), dict) else {}
        items = ec.get("items") or []
        if items:
            counts[(brute.leaf_text(items[0].get("item_category")), brute.leaf_text(items[0].get("item_id")))] += 1
    by_cat = collections.defaultdict(list)
    for (cat, item), n in counts.items():
        by_cat[cat].append((-n, item is None, item or "", item, n))
    want = set()
    for cat, lst in by_cat.items():
        for rank, (_, _, _, item, n) in enumerate(sorted(lst)[:10], 1):
            want.add((cat, rank, item, n))
    got = {tuple(r) for r in reports.top_viewed_items(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_item_views_per_item_brute(spark, data_root, folder):
    """Views and distinct viewers per item text over first deliveries."""
    import collections
    import brute
    from clickweave.sources.tables import read_table
    root = f"{data_root}/{folder}"
    rows = read_table(spark, root, "event_messages").collect()
    views, users = collections.Counter(), collections.defaultdict(set)
    for _, _, data in brute.first_deliveries([(r.seq, r.message_id, r.data) for r in rows]):
        obj = brute.load_object(data)
        if not obj or obj.get("event") != "view_item":
            continue
        ec = obj.get("ecommerce") if isinstance(obj.get("ecommerce"), dict) else {}
        items = ec.get("items") or []
        if items:
            item = brute.leaf_text(items[0].get("item_id"))
            views[item] += 1
            if obj.get("user_id") is not None:
                users[item].add(brute.leaf_text(obj.get("user_id")))
    want = {(i, n, len(users[i])) for i, n in views.items()}
    got = {tuple(r) for r in reports.item_views_per_item(spark, root).collect()}
    assert got == want
