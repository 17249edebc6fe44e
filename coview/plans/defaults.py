"""Default run parameters of the monthly jobs.

Every job takes its dates as arguments; these are only the defaults used
when a job is called with a session and a tables folder alone. They describe
one monthly run: the log month, the as-of day of the hot lists (the day after
the month) and the trailing windows of the two sales feeds.
"""

# Log month read by the click-log and also-viewed jobs.
LOG_START = "2024-04-01"
LOG_END = "2024-04-30"
# Day whose hot lists are built from the days before it.
AS_OF = "2024-05-01"
# Trailing window lengths, in days, of the transaction and order-record feeds.
TRANSACTION_DAYS = 30
ORDER_RECORD_DAYS = 60
# List lengths: neighbors per item and sale lines per category.
NEIGHBORS_K = 10
HOT_K = 29
