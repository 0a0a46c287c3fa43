"""DataFrame -> DataFrame operators.  None of them writes; see ``plans``."""
