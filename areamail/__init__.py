"""Service-area mailing on Spark.

Turns health-plan enrollment history into validated member mailings: picks
each member's current records, resolves plan, segment and county from dated
spans, keeps the members of affected plan keys and counties, attaches letter
materials, classifies incomplete records, and writes per-plan delivery files
with error, summary and reconciliation reports.
"""

__version__ = "0.1.0"
