"""Quality jobs on the bank's account table (``account_records``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions.values import EMAIL_PATTERN, matches_whole, normalize_text
from vigil.operators import checks as C
from vigil.operators.graph import connected_components, star_links
from vigil.operators.suite import run_suite
from vigil.plans.common import append_history, open_tables, settle

ACCOUNTS_ASSET = "warehouse.crm.accounts"
ACCOUNT_TYPES = ["checking", "savings"]
REQUIRED_FIELDS = ["first_name", "last_name", "email"]


def account_suite() -> list:
    """The account table's checks: keys, e-mail, type and completeness."""
    return [
        C.not_null("account_id", "id_not_null", "completeness", C.ERROR),
        C.not_null("email", "email_not_null", "completeness", C.ERROR),
        C.accepted_values("account_type", ACCOUNT_TYPES, "type_in_set", "validity", C.ERROR),
        C.matches_format("email", EMAIL_PATTERN, "email_format", "validity", C.WARN),
        C.unique("account_id", "id_unique", "uniqueness", C.ERROR),
        C.complete_records(REQUIRED_FIELDS, "complete_record", "completeness", C.WARN),
    ]


def account_check_suite(spark: SparkSession, root: str) -> DataFrame:
    """Run the account suite: one scan for the row checks, one keyed count for uniqueness.

    The verdicts are appended to the results history and returned.
    """
    accounts = open_tables(spark, root)["account_records"]
    results = settle(run_suite(accounts, account_suite()))
    append_history(results, ACCOUNTS_ASSET)
    return results


def incomplete_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Accounts lacking a required field, with the names of the missing fields."""
    accounts = open_tables(spark, root)["account_records"]
    check = C.complete_records(REQUIRED_FIELDS)
    return check.violations(accounts).select("account_id", F.col("detail").alias("missing"))


def invalid_emails(spark: SparkSession, root: str) -> DataFrame:
    """Accounts whose non-NULL e-mail does not match the address format as a whole."""
    accounts = open_tables(spark, root)["account_records"]
    return accounts.where(
        F.col("email").isNotNull() & ~matches_whole(F.col("email"), EMAIL_PATTERN)
    ).select("account_id", "email")


def unexpected_account_types(spark: SparkSession, root: str) -> DataFrame:
    """Accounts whose non-NULL type is not exactly one of the accepted types."""
    accounts = open_tables(spark, root)["account_records"]
    check = C.accepted_values("account_type", ACCOUNT_TYPES)
    return check.violations(accounts).select("account_id", "account_type")


def duplicate_emails(spark: SparkSession, root: str) -> DataFrame:
    """Normalised e-mail addresses shared by more than one account.

    Grouping is by the normalised address; the partial aggregate keeps one
    running set of ids per address and task. The id set of one address is the
    output itself, so it is bounded by what the job must report.
    """
    accounts = open_tables(spark, root)["account_records"]
    norm = accounts.select(normalize_text(F.col("email")).alias("email_norm"), "account_id")
    return (
        norm.where(F.col("email_norm").isNotNull() & (F.col("email_norm") != ""))
        .groupBy("email_norm")
        .agg(F.count_distinct("account_id").alias("n_accounts"),
             F.array_sort(F.collect_set("account_id")).alias("account_ids"))
        .where(F.col("n_accounts") > 1)
    )


def duplicate_account_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Accounts that probably describe the same person, linked transitively.

    Two accounts are linked by an equal normalised e-mail, or by equal
    normalised first and last names at the same branch. Clusters are the
    connected components of these links; each is named by its smallest id.
    """
    accounts = open_tables(spark, root)["account_records"].select(
        "account_id", "email", "first_name", "last_name", "branch_code"
    )
    email = normalize_text(F.col("email"))
    first = normalize_text(F.col("first_name"))
    last = normalize_text(F.col("last_name"))
    by_email = star_links(accounts, "account_id", F.when(email != "", email))
    by_name = star_links(
        accounts, "account_id",
        [F.when(first != "", first), F.when(last != "", last), F.col("branch_code")],
    )
    comps = connected_components(by_email.unionByName(by_name))
    sizes = comps.groupBy("comp").agg(F.count(F.lit(1)).alias("cluster_size"))
    out = comps.join(sizes, "comp").where(F.col("cluster_size") >= 2)
    return out.select(F.col("node").alias("account_id"), F.col("comp").alias("cluster_id"),
                      "cluster_size")


INVALID_EMAILS_SQL = r"""
SELECT account_id, email FROM account_records
WHERE email IS NOT NULL
  AND NOT regexp_full_match(email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}')
"""

UNEXPECTED_ACCOUNT_TYPES_SQL = """
SELECT account_id, account_type FROM account_records
WHERE account_type IS NOT NULL AND account_type NOT IN ('checking', 'savings')
"""

INCOMPLETE_ACCOUNTS_SQL = """
SELECT account_id,
       list_filter([CASE WHEN first_name IS NULL THEN 'first_name' END,
                    CASE WHEN last_name IS NULL THEN 'last_name' END,
                    CASE WHEN email IS NULL THEN 'email' END], lambda x: x IS NOT NULL) AS missing
FROM account_records
WHERE first_name IS NULL OR last_name IS NULL OR email IS NULL
"""

ACCOUNT_SUITE_VERDICTS_SQL = r"""
WITH t AS (SELECT * FROM account_records),
n AS (SELECT count(*) AS n_rows FROM t),
dup AS (SELECT coalesce(sum(c), 0) AS f FROM (SELECT account_id, count(*) AS c FROM t
        WHERE account_id IS NOT NULL GROUP BY account_id HAVING count(*) > 1)),
r AS (
  SELECT 'id_not_null' AS check_name, 'completeness' AS dimension, 'ERROR' AS severity,
         (SELECT count(*) FROM t WHERE account_id IS NULL) AS n_failed
  UNION ALL SELECT 'email_not_null', 'completeness', 'ERROR', (SELECT count(*) FROM t WHERE email IS NULL)
  UNION ALL SELECT 'type_in_set', 'validity', 'ERROR',
         (SELECT count(*) FROM t WHERE account_type IS NOT NULL AND account_type NOT IN ('checking', 'savings'))
  UNION ALL SELECT 'email_format', 'validity', 'WARN',
         (SELECT count(*) FROM t WHERE email IS NOT NULL AND NOT regexp_full_match(email,
          '[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}'))
  UNION ALL SELECT 'id_unique', 'uniqueness', 'ERROR', (SELECT f FROM dup)
  UNION ALL SELECT 'complete_record', 'completeness', 'WARN',
         (SELECT count(*) FROM t WHERE first_name IS NULL OR last_name IS NULL OR email IS NULL)
)
SELECT check_name, dimension, severity, (SELECT n_rows FROM n)::BIGINT AS n_rows,
       n_failed::BIGINT AS n_failed, n_failed = 0 AS passed
FROM r
"""

DUPLICATE_EMAILS_SQL = r"""
WITH n AS (SELECT regexp_replace(lower(email), '^\s+|\s+$', '', 'g') AS email_norm, account_id
           FROM account_records WHERE email IS NOT NULL)
SELECT email_norm, count(DISTINCT account_id)::BIGINT AS n_accounts, list_sort(list(DISTINCT account_id)) AS account_ids
FROM n WHERE email_norm <> '' GROUP BY email_norm HAVING count(DISTINCT account_id) > 1
"""
