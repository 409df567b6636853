"""DataFrame -> DataFrame operators; they work on batch and streaming input alike
unless a docstring says otherwise."""
