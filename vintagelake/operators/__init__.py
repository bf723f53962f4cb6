"""DataFrame operators of the warehouse: pure functions from DataFrames to a
DataFrame.  Only the load plans in :mod:`vintagelake.plans` write."""
