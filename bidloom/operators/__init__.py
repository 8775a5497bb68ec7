"""Generic DataFrame operators, parameterised by column and free of advertising-specific logic."""
