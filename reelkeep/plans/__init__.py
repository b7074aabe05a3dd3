"""Jobs composed from the operators: the catalogue load, person writes, the
backup audit log, table change sets and feed profiles."""
