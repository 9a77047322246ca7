"""Checkpointed streaming jobs. Every sink is its own query with its own
checkpoint, so each is written exactly once per message and can be stopped
or restarted without stalling or repeating the others."""
