"""feedworks: Spark jobs that turn public-health feeds, crawled pages, crawler exports and
document change logs into clean tables, reports and published results.

Every job is a lazy DataFrame plan: scans, joins, aggregates and windows that Catalyst plans
and Spark distributes.  Python runs inside tasks only where no built-in expression can do the
work (HTML extraction, batched delivery to an external receiver, a paged HTTP source).
"""

__all__ = ["session"]
