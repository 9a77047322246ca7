"""DataFrame -> DataFrame operators. Each works on batch and streaming
DataFrames alike unless its docstring says otherwise."""
