"""Column expressions for timestamps, intervals, bars and raw klines."""
