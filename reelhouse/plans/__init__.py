"""Query plans: one function per report or job result, over DataFrames."""
