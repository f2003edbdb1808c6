"""Column expressions shared by the operators: days, weekdays, months,
flags, catalogue links and trip event messages. All are built-in Spark
expressions, so they stay inside whole-stage code generation."""
