"""A route-to-market data warehouse on PySpark.

Vendors (distributors) sell to customers (outlets), whom sales reps visit along routes. The
package transforms raw source exports into versioned dimensions, bridge tables, fact tables and a
daily customer scorecard, keeps them up to date, and reports on them.
"""

__version__ = "0.2.0"
