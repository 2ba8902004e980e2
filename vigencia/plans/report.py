"""The period report: population allocated to operators by percentage share.

How the plan is laid out, and why
---------------------------------
The report joins the fact table to eleven dimension tables, and most joins
multiply rows rather than filter them. Joining the fact rows through the chain
one table at a time would shuffle the largest input a dozen times. Instead:

1. **Fact keys.** The distinct ``(uftrg_id, desde_dt, hasta_dt, versi_id)`` of
   the facts in scope are reduced to the current version per
   ``(uftrg_id, desde_dt)``: a map-side-combined aggregate plus a semi-join on
   that small key set, so a hot contract service never lands whole in a task.
2. **Links.** The dimension tables are joined to each other first, without any
   fact, into one table of links whose validity is the intersection of its
   parts'. The keys then meet it in one join, in which those that can't connect
   drop out. Tables that only multiply rows (registered periods, the second
   provider row, sibling and repeated contracts) are pre-counted per key and
   carried as a multiplicity ``_n`` instead of being joined row by row; sibling
   contracts come from running totals per day. Period-activity tests use literal
   bounds for a single period, so they reach the scans as pushed filters; for a
   report over many months each fact key carries its own month.
3. **Facts.** The full fact rows are joined to the links once, on the key.
   That single join is the only pass over the fact rows besides the key scan
   and the final aggregation, which combines map-side.

``_n`` is applied as ``sum(measure * _n)``, which equals summing ``_n`` copies.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigencia.functions.shares import one_weight
from vigencia.functions.temporal import active_in, covers
from vigencia.operators.allocation import operator_shares
from vigencia.operators.intervals import count_overlapping
from vigencia.period import DATA_SPAN, JULY_2017, Period
from vigencia.tables import AMOUNT, Tables

COLLECTION_ACTIVITIES = (1, 2)

REPORT_COLUMNS = (
    "desde_dt", "unadm_id", "activ_id", "unges_id", "elmun_id", "unfac_id", "tprec_id",
    "tpent_id", "tpgfa_id", "proce_id", "prove_nm", "operador_id", "pobdc_qt", "pobgc_qt",
    "porcentaje_qt", "ute_id", "porcentaje_ute_qt", "mediospp_sn",
)
DIMENSION_COLUMNS = tuple(c for c in REPORT_COLUMNS if c not in ("pobdc_qt", "pobgc_qt"))

CONNECTED_COLUMNS = (
    "desde_dt", "uftrg_id", "ufuga_id", "unadm_id", "activ_id", "unges_id", "elmun_id",
    "unfac_id", "tprec_id", "tpent_id", "proce_id", "prove_nm", "pobin_qt", "pobla_qt",
)


# ---------------------------------------------------------------------------
# Fact scope: which facts enter, and which period each belongs to.
# ---------------------------------------------------------------------------

@dataclass(frozen=True)
class Scope:
    """Which facts a report reads and the period each one is judged against.

    ``per_month`` gives every fact the calendar month of its ``desde_dt`` as its
    period (a report per month, computed in one plan); otherwise all facts share
    ``period``. ``day`` restricts facts to one start day while dimensions are
    still judged against ``period``. Without a period, facts of all months enter.
    """

    period: Period | None
    per_month: bool = False
    day: dt.date | None = None

    def fact_filter(self) -> Column:
        d = F.col("desde_dt")
        if self.day is not None:
            return d == F.lit(self.day)
        if self.period is None:
            return d.isNotNull()
        return d.between(F.lit(self.period.start), F.lit(self.period.end))

    def joined(self, df: DataFrame) -> DataFrame:
        """``df`` as a side of a join, which a report over many months makes by sorting.

        Such a report holds the dimension tables and the links whole. Their compressed
        size lets Spark broadcast them, though each takes many times that size in the
        driver's memory. What one period keeps of them is small.
        """
        return df.hint("merge") if self.per_month else df

    def tag(self, df: DataFrame) -> DataFrame:
        """Add ``ps``/``pe`` (period bounds) when they vary per fact."""
        if not self.per_month:
            return df
        return df.withColumn("ps", F.trunc("desde_dt", "month")).withColumn("pe", F.last_day("desde_dt"))

    @property
    def bounds(self) -> tuple[dt.date | Column, dt.date | Column]:
        if self.per_month:
            return F.col("ps"), F.col("pe")
        return self.period.start, self.period.end

    @property
    def period_columns(self) -> list[str]:
        return ["ps", "pe"] if self.per_month else []


def months_scope(span: Period = DATA_SPAN) -> Scope:
    """Every calendar month of ``span``, each fact in the month of its start."""
    first, last = span.months()[0], span.months()[-1]
    return Scope(Period(first.start, last.end), per_month=True)


def every_month_scope() -> Scope:
    """Every calendar month in which a fact starts."""
    return Scope(None, per_month=True)


# ---------------------------------------------------------------------------
# Joins
# ---------------------------------------------------------------------------

def _join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str | tuple[str, str]],
    how: str = "inner",
    residual: Column | None = None,
) -> DataFrame:
    """Equi-join on named keys with an optional residual condition.

    The right side's key columns are renamed so a residual may refer to any
    column of either side by its plain name; they are dropped afterwards.
    """
    pairs = [(k, k) if isinstance(k, str) else k for k in on]
    renamed = {r: f"_r_{r}" for _, r in pairs}
    right = right.select([F.col(c).alias(renamed.get(c, c)) for c in right.columns])
    cond = reduce(lambda a, b: a & b, [F.col(lk) == F.col(renamed[rk]) for lk, rk in pairs])
    if residual is not None:
        cond = cond & residual
    return left.join(right, cond, how).drop(*renamed.values())


def _active_join(
    left: DataFrame,
    dim: DataFrame,
    on: Sequence[str | tuple[str, str]],
    frm: str,
    to: str,
    scope: Scope,
    how: str = "inner",
    residual: Column | None = None,
) -> DataFrame:
    """Join to the dimension rows active in each left row's period.

    With one period for all rows the test is applied to the dimension before
    the join, so it is pushed to the scan; with a period per row it is part of
    the join condition.
    """
    s, e = scope.bounds
    if scope.per_month:
        test = active_in(frm, to, s, e)
        residual = test if residual is None else residual & test
    else:
        dim = dim.where(active_in(frm, to, s, e))
    return _join(left, scope.joined(dim), on, how, residual)


def _count(df: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Rows per non-NULL key, as a multiplicity column."""
    cond = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    return df.where(cond).groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


# ---------------------------------------------------------------------------
# Stage 1: fact keys
# ---------------------------------------------------------------------------

def current_fact_keys(population: DataFrame, scope: Scope, latest: bool = True) -> DataFrame:
    """Distinct keys of the facts in scope, reduced to the top version.

    Columns: ``uftrg_id, desde_dt, hasta_dt`` (+ ``versi_id`` when ``latest``)
    and the period columns of the scope. Keys with a NULL ``hasta_dt`` are
    dropped after the version choice, since such a fact never overlaps a
    contract; the top version is chosen among all rows of the key.
    """
    base = population.where(F.col("uftrg_id").isNotNull() & F.col("desde_dt").isNotNull())
    base = base.where(scope.fact_filter())
    if latest:
        base = base.where(F.col("versi_id").isNotNull())
        kv = base.select("uftrg_id", "desde_dt", "versi_id", "hasta_dt").distinct()
        top = F.max("versi_id").over(Window.partitionBy("uftrg_id", "desde_dt"))
        keys = kv.withColumn("_top", top).where(F.col("versi_id") == F.col("_top")).drop("_top")
    else:
        keys = base.select("uftrg_id", "desde_dt", "hasta_dt").distinct()
    return scope.tag(keys.where(F.col("hasta_dt").isNotNull()))


# ---------------------------------------------------------------------------
# Stage 2: links from fact keys to dimension rows
# ---------------------------------------------------------------------------

def contract_intervals(contracts: DataFrame) -> DataFrame:
    """Distinct validity intervals of each (activity, provider) pair, with their number of contract rows.

    A pair may hold a large share of all contracts; its distinct intervals are
    bounded by the calendar, so joins to them don't grow with its rows.
    """
    return contracts.where(F.col("desde_dt").isNotNull()).groupBy(
        "ugact_id", "unfac_id", F.col("desde_dt").alias("uf_from"), F.col("hasta_dt").alias("uf_to")
    ).agg(F.count(F.lit(1)).alias("uf_rows"))


def _sibling_counts(x: DataFrame, contracts: DataFrame) -> DataFrame:
    """Contract rows with the same activity and provider overlapping each fact interval of ``x``, where there are any."""
    keys = ["ugact_id", "unfac_id"]
    asked = x.select(*keys, "desde_dt", "hasta_dt").distinct()
    return count_overlapping(contract_intervals(contracts), asked, keys, "uf_rows", "n_uf")


def _active_rows(t: Tables, table: str, scope: Scope, *columns: str | Column) -> DataFrame:
    """A dated table's rows with the days ``p_from`` to ``p_to`` on which a period finds them active.

    A row is active in the period that it starts in even if it ends before, so an
    inverted one counts on its first day. One period for all facts is tested here
    and reaches the scan.
    """
    df = t[table].where(F.col("desde_dt").isNotNull())
    if not scope.per_month:
        df = df.where(active_in("desde_dt", "hasta_dt", *scope.bounds))
    end = F.when(F.col("hasta_dt").isNotNull(), F.greatest("desde_dt", "hasta_dt"))
    return df.select(*columns, F.col("desde_dt").alias("p_from"), end.alias("p_to"))


def _contracted_services(t: Tables, scope: Scope) -> DataFrame:
    """Contract services with their contract's activity and provider.

    ``n_d`` counts the contract's rows, which a report meets in two roles: with
    the service, and again by contract and activity.
    """
    services = _active_rows(
        t, "contract_services", scope, "uftrg_id", "ufuga_id", "muntr_id", F.col("desde_dt").alias("f_from"), F.col("hasta_dt").alias("f_to")
    ).withColumnsRenamed({"p_from": "a_from", "p_to": "a_to"})
    own = t["contracts"].groupBy("ufuga_id", "ugact_id", "unfac_id").agg(F.count(F.lit(1)).alias("n_own"))
    again = F.sum("n_own").over(Window.partitionBy("ufuga_id", "ugact_id"))  # one row a provider
    contracts = own.select("ufuga_id", "ugact_id", "unfac_id", (F.col("n_own") * again).alias("n_d"))
    return services.join(scope.joined(contracts.where("ugact_id is not null and unfac_id is not null")), "ufuga_id")


def dimension_links(t: Tables, scope: Scope, within_month: bool = True) -> DataFrame:
    """Every way from a contract service to the rows that a report shows with it, whatever the facts.

    A link joins a contract service to its contract, a collection activity with a
    community, a municipal service, a covered municipality and a provider. Its
    validity is the intersection of its parts':

    - a fact's own interval must lie within ``f_from`` to ``f_to``;
    - a period finds all parts active if it ends on ``a_from`` or later and starts
      on ``a_to`` or earlier.

    A NULL end is open. ``n_d`` counts the repeated contract and provider rows behind
    a link. With a period for each fact, ``within_month`` drops links whose parts are
    never active in the same calendar month.
    """
    def narrow(x: DataFrame, table: str, on: list[str], *columns: str, rows: Column | None = None) -> DataFrame:
        dim = _active_rows({table: t[table] if rows is None else t[table].where(rows)}, table, scope, *on, *columns)
        x = x.join(scope.joined(dim), on).withColumn("a_from", F.greatest("a_from", "p_from")).withColumn("a_to", F.least("a_to", "p_to")).drop("p_from", "p_to")
        meet = F.col("a_to").isNull() | (F.trunc("a_from", "month") <= F.col("a_to"))
        return x.where(meet) if scope.per_month and within_month else x

    collection = F.col("activ_id").isin(*COLLECTION_ACTIVITIES) & F.col("comau_id").isNotNull()
    x = narrow(_contracted_services(t, scope), "managed_activities", ["ugact_id"], "unadm_id", "activ_id", "unges_id", rows=collection)
    x = narrow(x, "municipal_services", ["muntr_id"], "elmun_id", "tprec_id", "proce_id")
    x = narrow(x, "coverage", ["ugact_id", "elmun_id"])
    spells = t["municipalities"].where(F.col("desde_dt").isNotNull()).select(
        "elmun_id", "tpent_id", F.col("desde_dt").alias("s_from"), F.col("hasta_dt").alias("s_to")
    )
    x = x.join(scope.joined(spells), "elmun_id").withColumn("f_from", F.greatest("f_from", "s_from")).withColumn("f_to", F.least("f_to", "s_to")).drop("s_from", "s_to")
    providers = t["providers"].select(F.col("prove_id").alias("unfac_id"), "prove_nm")
    x = x.join(scope.joined(providers), "unfac_id").join(scope.joined(_count(providers, ["unfac_id"], "n_v")), "unfac_id")
    return x.withColumn("n_d", F.col("n_d") * F.col("n_v")).drop("n_v", "muntr_id")


def _within(links: DataFrame, keys: DataFrame, scope: Scope, keep: Sequence[str] = ()) -> DataFrame:
    """Fact keys joined to the links whose validity holds them and their periods; ``keep`` names validity columns that stay."""
    holds = covers("f_from", "f_to", "desde_dt", "hasta_dt")
    if scope.per_month:
        holds = holds & (F.col("a_from") <= F.col("pe")) & (F.col("a_to").isNull() | (F.col("a_to") >= F.col("ps")))
    return _join(keys, scope.joined(links), ["uftrg_id"], residual=holds).drop(*{"f_from", "f_to", "a_from", "a_to"} - set(keep))


def _fact_links(keys: DataFrame, t: Tables, scope: Scope, links: DataFrame | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """Fact keys joined to every matching contract, activity, municipality and
    provider row, with multiplicity ``_n``; one row per distinct combination of
    output-bearing rows. Other columns of ``keys`` go along."""
    x = _within(dimension_links(t, scope) if links is None else links, keys, scope, keep)
    periods = t["contract_periods"].where(scope.fact_filter())
    x = _join(x, scope.joined(_count(periods, ["ufuga_id", "desde_dt"], "n_p")), ["ufuga_id", "desde_dt"])
    siblings = _sibling_counts(_within(_contracted_services(t, scope), keys, scope), scope.joined(t["contracts"]))
    x = x.join(scope.joined(siblings), on=["ugact_id", "unfac_id", "desde_dt", "hasta_dt"])
    return x.withColumn("_n", F.col("n_p") * F.col("n_d") * F.col("n_uf")).drop("n_p", "n_d", "n_uf")


def _attach_billing_and_shares(links: DataFrame, t: Tables, scope: Scope) -> DataFrame:
    """Left-join the billing typology active in the period and the operator shares."""
    billing = t["billing_types"].select(
        "elmun_id", "tpgfa_id", F.col("desde_dt").alias("tf_from"), F.col("hasta_dt").alias("tf_to")
    )
    x = _active_join(links, billing, ["elmun_id"], "tf_from", "tf_to", scope, how="left")
    x = x.drop("tf_from", "tf_to")
    shares = operator_shares(t["venture_members"], scope.joined(t["assignments"]))
    return _join(x, scope.joined(shares), ["ufuga_id"], how="left")


# ---------------------------------------------------------------------------
# Stage 3: facts joined once
# ---------------------------------------------------------------------------

def _fact_rows(population: DataFrame, scope: Scope, latest: bool) -> DataFrame:
    return population.where(scope.fact_filter()).select(
        "uftrg_id", "versi_id", "desde_dt", "hasta_dt", "pobin_qt", "pobla_qt"
    )


def _join_facts(population: DataFrame, links: DataFrame, scope: Scope, latest: bool) -> DataFrame:
    keys = ["uftrg_id", "desde_dt", "hasta_dt"] + (["versi_id"] if latest else [])
    facts = _fact_rows(population, scope, latest)
    if not latest:
        links = links.drop("versi_id")
    return facts.join(scope.joined(links), on=keys)


def connected_facts(t: Tables, period: Period = JULY_2017, scope: Scope | None = None) -> DataFrame:
    """Current facts of the period joined to every matching dimension row.

    One row per combination of a current fact with an active contract service
    containing it, its contract (twice), a registered period start, an active
    collection activity with a community, an active municipal service, a
    municipality spell containing the fact, active coverage, two provider rows
    and an overlapping sibling contract. Repeats multiply.
    """
    scope = scope or Scope(period)
    keys = current_fact_keys(t["population"], scope)
    links = _fact_links(keys, t, scope)
    rows = _join_facts(t["population"], links, scope, latest=True)
    rows = rows.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("_n"))))
    return rows.select(*CONNECTED_COLUMNS)


def _sum_times(measure: str) -> Column:
    return F.sum(F.col(measure) * F.col("_n").cast("decimal(19,0)"))


def _weighted(total: Column) -> Column:
    """``total * coalesce(w, 1)`` kept exact at 16 places."""
    return (total.cast("decimal(22,4)") * F.coalesce(F.col("w"), one_weight())).cast(AMOUNT)


def _with_defaults(df: DataFrame) -> DataFrame:
    zero = F.lit(0).cast("bigint")
    return (
        df.withColumn("tpgfa_id", F.coalesce("tpgfa_id", "tpent_id"))
        .withColumn("proce_id", F.coalesce("proce_id", zero))
        .withColumn("operador_id", F.coalesce("operador_id", zero))
        .withColumn("ute_id", F.coalesce("ute_id", zero))
    )


def allocated_rows(t: Tables, scope: Scope, latest: bool = True) -> DataFrame:
    """Fact rows with dimensions, billing typology, shares and multiplicity."""
    keys = current_fact_keys(t["population"], scope, latest=latest)
    links = _attach_billing_and_shares(_fact_links(keys, t, scope), t, scope)
    return _join_facts(t["population"], links, scope, latest)


def allocate_detail(rows: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Group by the dimensions, the raw share columns and both measures.

    Defaults are applied after grouping, so several output rows may share all
    sixteen dimension columns. A group's measures are one value each, so their sums
    are that value times the group's rows, and only the row count is shuffled.
    """
    keys = [*extra_keys, *[c for c in DIMENSION_COLUMNS], "w", "pobin_qt", "pobla_qt"]
    g = rows.groupBy(*keys).agg(F.sum("_n").alias("_n"))
    times = F.col("_n").cast("decimal(19,0)")
    g = g.withColumn("pobdc_qt", _weighted(F.col("pobin_qt") * times)).withColumn("pobgc_qt", _weighted(F.col("pobla_qt") * times))
    return _with_defaults(g).select(*extra_keys, *REPORT_COLUMNS)


def allocate_merged(rows: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Group by the sixteen dimension columns after defaults; sum measure x weight."""
    keys = [*extra_keys, *DIMENSION_COLUMNS]
    return sum_weighted(_with_defaults(rows), keys).select(*extra_keys, *REPORT_COLUMNS)


def sum_weighted(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Both measures times weight, summed by ``keys`` and exact at 16 places."""
    per_w = rows.groupBy(*keys, "w").agg(_sum_times("pobin_qt").alias("_in"), _sum_times("pobla_qt").alias("_la"))
    per_w = per_w.withColumn("_in", _weighted(F.col("_in"))).withColumn("_la", _weighted(F.col("_la")))
    return per_w.groupBy(*keys).agg(
        F.sum("_in").cast(AMOUNT).alias("pobdc_qt"), F.sum("_la").cast(AMOUNT).alias("pobgc_qt")
    )


def allocation_report(t: Tables, period: Period = JULY_2017) -> DataFrame:
    """The period report, detail profile: latest versions, grouped with the raw share columns."""
    return allocate_detail(allocated_rows(t, Scope(period)))


def merged_period(d: dt.date, end_floor: dt.date = JULY_2017.end) -> Period:
    """The job's period for a start day: ``d`` to the later of ``d`` and the fixed end."""
    return Period(d, max(d, end_floor))


def allocation_report_merged(t: Tables, d: dt.date = JULY_2017.start) -> DataFrame:
    """The period report, merged profile.

    Facts are the rows starting exactly on ``d``, every version added together;
    rows are merged on the sixteen output dimensions and sorted by unit,
    activity, management unit and municipality, compared as text.
    """
    scope = Scope(merged_period(d), day=d)
    rep = allocate_merged(allocated_rows(t, scope, latest=False))
    return sort_report(rep)


def sort_report(rep: DataFrame) -> DataFrame:
    return rep.orderBy(
        F.col("unadm_id").asc_nulls_first(),
        F.col("activ_id").cast("string").asc_nulls_first(),
        F.col("unges_id").asc_nulls_first(),
        F.col("elmun_id").asc_nulls_first(),
    )


def monthly_report(t: Tables, span: Period = DATA_SPAN) -> DataFrame:
    """The period report of every calendar month of ``span`` in one plan.

    Each fact is judged against the month of its own ``desde_dt``, so a fact
    counts only in that month; the result carries ``period_start``.
    """
    scope = months_scope(span)
    rows = allocated_rows(t, scope).withColumn("period_start", F.trunc("desde_dt", "month"))
    return allocate_detail(rows, extra_keys=("period_start",))


def with_population(t: Tables, population: DataFrame) -> dict[str, DataFrame]:
    """The same tables with the fact table replaced."""
    out = dict(t)
    out["population"] = population
    return out


def population_as_of(population: DataFrame, load_time: dt.datetime) -> DataFrame:
    """Fact rows loaded at or before ``load_time``; rows without a load time are out."""
    return population.where(F.col("carga_ts") <= F.lit(load_time))


DEFAULT_AS_OF = dt.datetime(2017, 9, 1)


def report_as_of_load(t: Tables, period: Period = JULY_2017, load_time: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The period report as it would have been issued at ``load_time``."""
    return allocation_report(with_population(t, population_as_of(t["population"], load_time)), period)


def report_restatement_diff(
    t: Tables, period: Period = JULY_2017, load_time: dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Groups of the period report whose total changed after ``load_time``.

    Groups are the sixteen dimension columns, NULLs grouping together. Both reports
    come from one set of links: each fact key carries its inhabitants as known then
    and as known now. A group missing on one side, or whose sum is NULL, counts as
    zero in ``delta``.
    """
    scope = Scope(period)
    pop = t["population"].where(scope.fact_filter() & F.col("uftrg_id").isNotNull() & F.col("versi_id").isNotNull())
    early = F.coalesce(F.col("carga_ts") <= F.lit(load_time), F.lit(False))
    tops = pop.groupBy("uftrg_id", "desde_dt").agg(F.max("versi_id").alias("top"), F.max(F.when(early, F.col("versi_id"))).alias("top_then"))
    then = early & (F.col("versi_id") == F.col("top_then"))
    now = F.col("versi_id") == F.col("top")
    sides = {"before_qt": F.coalesce(then, F.lit(False)), "after_qt": now}
    keys = pop.where(F.col("hasta_dt").isNotNull()).join(tops, ["uftrg_id", "desde_dt"]).groupBy("uftrg_id", "desde_dt", "hasta_dt").agg(
        *[F.sum(F.when(known, F.col("pobin_qt"))).alias(c) for c, known in sides.items()],
        *[F.max(known).alias(f"has_{c}") for c, known in sides.items()],
    ).where("has_before_qt or has_after_qt")
    rows = _with_defaults(_attach_billing_and_shares(_fact_links(keys, t, scope), t, scope))
    per_w = rows.groupBy(*DIMENSION_COLUMNS, "w").agg(*[_sum_times(c).alias(c) for c in sides], *[F.max(f"has_{c}").alias(f"has_{c}") for c in sides])
    both = per_w.groupBy(*DIMENSION_COLUMNS).agg(
        *[F.sum(_weighted(F.col(c))).cast(AMOUNT).alias(c) for c in sides], *[F.max(f"has_{c}").alias(f"has_{c}") for c in sides]
    )
    zero = F.lit(Decimal(0)).cast(AMOUNT)
    changed = ~(F.col("has_before_qt") & F.col("has_after_qt")) | ~F.col("before_qt").eqNullSafe(F.col("after_qt"))
    return both.where(changed).select(
        *DIMENSION_COLUMNS, "before_qt", "after_qt", (F.coalesce("after_qt", zero) - F.coalesce("before_qt", zero)).cast(AMOUNT).alias("delta")
    )


DEFAULT_DRILL_FILTERS: tuple[dict[str, str], ...] = (
    {"unadm_id": "UA1", "tprec_id": "0113"},
    {"unges_id": "UG723"},
)
DRILL_COLUMNS = ("unadm_id", "unges_id", "tprec_id", "elmun_id")


def drill_down(report: DataFrame, filters: Sequence[dict[str, str]] = DEFAULT_DRILL_FILTERS) -> DataFrame:
    """Report rows matching every condition of at least one filter; NULL matches nothing."""
    def one(f: dict[str, str]) -> Column:
        bad = set(f) - set(DRILL_COLUMNS)
        if bad:
            raise ValueError(f"drill-down filters accept {DRILL_COLUMNS}, not {sorted(bad)}")
        return reduce(lambda a, b: a & b, [F.col(k) == F.lit(v) for k, v in f.items()], F.lit(True))

    if not filters:
        return report.limit(0)
    cond = reduce(lambda a, b: a | b, [F.coalesce(one(f), F.lit(False)) for f in filters])
    return report.where(cond)


def drill_down_report(t: Tables, period: Period = JULY_2017, filters=DEFAULT_DRILL_FILTERS) -> DataFrame:
    return drill_down(allocation_report(t, period), filters)
