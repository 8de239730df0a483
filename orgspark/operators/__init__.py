"""Generic DataFrame operators: tree closure and inheritance, nesting, change detection."""
