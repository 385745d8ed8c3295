"""Bulk compare-and-set of customer credentials.

Requests of one username take effect one at a time in ``(requested_at,
request_id)`` order: a request succeeds when its old token equals the
username's current token, and then its new token becomes current.  Tokens
are opaque (already hashed) values; they are compared but never reported.

The sequential rule is evaluated set-wise.  While the token stays ``t``, the
next success is the first later request whose old token is ``t``; so each
request ``i`` points to ``next(i)``, the first later request of the same
username whose old token equals ``i``'s new token, and the successes are the
chain that starts at the first request presenting the stored password.  The
chain is marked by pointer doubling: round ``k`` extends the marked prefix by
``2**k`` links and squares the pointers, so a chain of length ``L`` needs
about ``log2(L)`` rounds of joins however many requests one user makes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

OUTCOME_COLUMNS = ["request_id", "username", "outcome"]


def _position() -> F.Column:
    return F.struct(F.col("requested_at"), F.col("request_id"))


def account_tokens(customers: DataFrame) -> DataFrame:
    """``username, password`` for usernames whose rows hold exactly one distinct password."""
    return (
        customers.filter(F.col("username").isNotNull())
        .groupBy("username")
        .agg(F.countDistinct("password").alias("_n"), F.max("password").alias("password"))
        .filter((F.col("_n") == 1) & F.col("password").isNotNull())
        .select("username", "password")
    )


def _next_links(requests: DataFrame) -> DataFrame:
    """``request_id, next_id``: the first later request of the same username
    whose old token equals this request's new token."""
    asks = requests.select("username", F.col("new_token").alias("token"), "request_id", "requested_at", F.lit(1).alias("_kind"))
    offers = requests.select("username", F.col("old_token").alias("token"), "request_id", "requested_at", F.lit(0).alias("_kind"))
    # Scanning newest first, the minimum over earlier rows of the scan is the
    # first offer after this request; on a tie of position the ask sorts
    # first, so a request never links to itself.
    scan = Window.partitionBy("username", "token").orderBy(
        F.desc("requested_at"), F.desc("request_id"), F.desc("_kind")
    ).rowsBetween(Window.unboundedPreceding, -1)
    return (
        asks.unionByName(offers)
        .withColumn("_next", F.min(F.when(F.col("_kind") == 0, _position())).over(scan))
        .filter((F.col("_kind") == 1) & F.col("_next").isNotNull())
        .select("request_id", F.col("_next.request_id").alias("next_id"))
    )


def successful_requests(requests: DataFrame, tokens: DataFrame, checkpoint_every: int = 1) -> DataFrame:
    """``request_id`` of every request that succeeds (valid usernames, no NULL fields).

    Squaring the pointers joins ``jump`` with itself, so its plan doubles each
    round; a reliable checkpoint every round keeps the plan one join deep and
    lets a lost executor resume from the last round.
    """
    live = requests.join(tokens, "username")
    first = (
        live.filter(F.col("old_token") == F.col("password"))
        .groupBy("username")
        .agg(F.min(_position()).alias("_p"))
        .select(F.col("_p.request_id").alias("request_id"))
    )
    links = _next_links(live.drop("password"))
    marked = first
    jump = links
    rounds = 0
    while True:
        reached = marked.join(jump, "request_id").select(F.col("next_id").alias("request_id"))
        grown = marked.unionByName(reached).distinct()
        jump = (
            jump.alias("a")
            .join(jump.alias("b"), F.col("a.next_id") == F.col("b.request_id"))
            .select(F.col("a.request_id").alias("request_id"), F.col("b.next_id").alias("next_id"))
        )
        rounds += 1
        if rounds % checkpoint_every == 0:
            grown = grown.checkpoint(eager=True)
            jump = jump.checkpoint(eager=True)
        # Links only point forward in time, so a round that reaches nothing
        # new has walked every chain to its end.
        if reached.isEmpty():
            return grown
        marked = grown


def change_credentials(customers: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply a batch of credential requests.

    Returns (``request_id, username, outcome`` per request, the customers
    table with replaced tokens).  Outcomes: ``skipped`` when the username,
    old or new token is NULL; ``rejected`` for an unknown username, a
    username whose rows disagree on the password, or a wrong old token;
    ``changed`` otherwise.
    """
    complete = F.col("username").isNotNull() & F.col("old_token").isNotNull() & F.col("new_token").isNotNull()
    tokens = account_tokens(customers)
    candidates = requests.filter(complete)
    winners = successful_requests(candidates, tokens).withColumn("_won", F.lit(True))
    outcomes = (
        requests.join(winners, "request_id", "left")
        .select(
            "request_id",
            "username",
            F.when(~complete, F.lit("skipped"))
            .when(F.col("_won"), F.lit("changed"))
            .otherwise(F.lit("rejected"))
            .alias("outcome"),
        )
    )
    final = (
        candidates.join(winners, "request_id")
        .groupBy("username")
        .agg(F.max(F.struct(_position().alias("p"), F.col("new_token").alias("t"))).alias("_last"))
        .select("username", F.col("_last.t").alias("_token"))
    )
    updated = (
        customers.join(final, "username", "left")
        .withColumn("password", F.coalesce(F.col("_token"), F.col("password")))
        .drop("_token")
        .select(*customers.columns)
    )
    return outcomes, updated
