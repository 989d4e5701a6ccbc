"""Column expressions shared by the operators: text, numbers and UTC time."""
