"""DuckDB reference queries for the jobs in :mod:`fraudlens.plans.customers`."""

from fraudlens.plans.inputs_sql import (
    CHANGES,
    DEMOGRAPHICS,
    REQUEST_FIELDS,
    TRANSACTIONS,
    whole,
)


def enrichment_sql(join_condition: str) -> str:
    """Build SQL joining each transaction ``t`` to its customer's latest change ``c`` matching ``join_condition``."""
    return f"""(
SELECT t.*, change_seq, {DEMOGRAPHICS}
FROM {TRANSACTIONS} t LEFT JOIN {CHANGES} c ON t.customer_id = c.customer_id AND {join_condition}
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY change_ts DESC, change_seq DESC) = 1)"""


AS_OF_EVENT_TIME = enrichment_sql(
    "c.change_ts <= coalesce(t.event_created_at_ts, t.arrived_at)"
)

TYPED_CHANGES = f"""
SELECT change_seq, customer_id, years AS age, gender, location, subscription_type, months AS tenure_months,
       income_bracket, concat_ws(',', CASE WHEN c.age IS NOT NULL AND years IS NULL THEN 'age' END,
         CASE WHEN c.tenure_months IS NOT NULL AND months IS NULL THEN 'tenure_months' END) AS errors
FROM (SELECT *, {whole("age")} AS years, {whole("tenure_months")} AS months FROM {CHANGES}) c
"""


def latest_changes_sql(condition: str) -> str:
    return f"""
SELECT customer_id, change_seq, change_ts, {DEMOGRAPHICS} FROM {CHANGES} WHERE {condition}
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY change_ts DESC, change_seq DESC) = 1
"""


CUSTOMER_SNAPSHOT = latest_changes_sql("change_ts <= TIMESTAMP '2025-05-24'")

ENRICHED_WITH_LATEST = (
    f"SELECT event_id, change_seq, {REQUEST_FIELDS} FROM {enrichment_sql('true')}"
)

ENRICHED_AS_OF = (
    f"SELECT event_id, change_seq, {REQUEST_FIELDS} FROM {AS_OF_EVENT_TIME}"
)
