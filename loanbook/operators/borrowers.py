"""Who owes: one borrower per loan, although borrower keys are written in several ways."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.operators.components import connected_components
from loanbook.operators.quality import normalised_customer_key
from loanbook.workspace import stored


def linking_key(customer_id: F.Column) -> F.Column:
    """The borrower key that links loans: without outer white space, in upper case, NULL if nothing is left."""
    return F.nullif(normalised_customer_key(customer_id), F.lit(""))


def resolve_borrowers(raw: DataFrame) -> DataFrame:
    """``loan_id``, ``borrower_id`` and ``borrower_loans`` for every loan of the ledger.

    Loans belong to one borrower if rows of theirs carry the same key, or if a
    chain of such loans connects them. The borrower is named by the smallest
    key on any row of its loans. A loan without any key is a borrower of its
    own, with a NULL ``borrower_id``; rows without a ``loan_id`` are left out.

    Nearly every loan has a single key, which already is its borrower unless
    another loan links that key to a smaller one. So only the keys of loans
    with several keys enter the search for connected components, and a key
    that a tenth of all loans share is one node there.
    """
    rows = raw.where(F.col("loan_id").isNotNull()).select("loan_id", linking_key(F.col("Customer_ID")).alias("key"))
    loans, _ = stored(rows.groupBy("loan_id").agg(F.min("key").alias("key"), F.max("key").alias("last_key")), "loans")
    several = loans.where("key < last_key").select("loan_id", F.col("key").alias("a"))
    links = rows.join(several, "loan_id").where("key > a").select("a", F.col("key").alias("b"))
    roots = connected_components(links)
    named = loans.join(roots, F.col("key") == F.col("node"), "left").select("loan_id", F.coalesce("root", "key").alias("borrower_id"))
    sizes = named.where(F.col("borrower_id").isNotNull()).groupBy("borrower_id").agg(F.count(F.lit(1)).alias("borrower_loans"))
    return named.join(sizes, "borrower_id", "left").select("loan_id", "borrower_id", F.coalesce("borrower_loans", F.lit(1)).cast("bigint").alias("borrower_loans"))
