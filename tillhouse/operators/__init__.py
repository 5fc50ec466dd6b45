"""DataFrame operators that take and return DataFrames without persisting output."""
