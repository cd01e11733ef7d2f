"""DataFrame-to-DataFrame operators.  None of them collects rows or changes
session settings; callers decide when to act and where to write."""
