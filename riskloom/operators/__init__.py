"""Table-agnostic DataFrame operators and fitted steps, parameterised by column name."""
