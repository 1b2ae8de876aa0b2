"""DataFrame -> DataFrame operators.  None of them changes its inputs or holds state."""
