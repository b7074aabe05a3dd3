"""Reading feeds and text files; creating, appending and widening stored tables."""
