"""Graph operators: functions from edge DataFrames ``(src, dst)`` to DataFrames.

Ids may be ``bigint`` or ``string``; operators keep the type they are given.
"""
