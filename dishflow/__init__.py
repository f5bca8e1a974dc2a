"""dishflow: a Spark-native warehouse for a restaurant delivery marketplace.

Raw sources (a loyalty database, a document store of users, restaurants and
orders, and a courier service's paged API) are landed in a staging layer,
normalised into a snowflake model and summarised into two payout marts:
daily restaurant settlements and monthly courier ledgers.

Every transform is a pure function from DataFrames to a DataFrame, so batch
jobs, Structured Streaming micro-batches and ad-hoc queries share one
implementation.
"""

__version__ = "0.1.0"
