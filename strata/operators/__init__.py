"""Schema-independent DataFrame operators.  None of them hard-codes a dataset's columns."""
