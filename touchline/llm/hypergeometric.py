"""Dealing exact quotas out to shards at random, with built-in functions only.

If all items were shuffled and cut into shards, the number of each kind in the first half of the shards would be
multivariate hypergeometric. So those numbers are drawn directly, and then those of each half, down to single shards.
The items themselves are never listed.
"""

import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    ceil,
    coalesce,
    col,
    flatten,
    floor,
    get,
    greatest,
    inline,
    lit,
    log,
    log2,
    posexplode,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    sqrt,
    transform,
    xxhash64,
    zip_with,
)

from touchline.llm.expressions import bind, power_of_two, make_struct, prefix_scan

# The tree's nodes are dealt over the cluster anew after so many levels.
_LEVELS_PER_STAGE = 6


def split_quotas(totals: DataFrame, shards: int, seed: int) -> DataFrame:
    """From one row with an array ``quotas``: the ``count`` of each ``kind``, a place in that array, in each ``shard``.

    The counts of a kind add up to its quota, and the shards' totals are at most one apart. Zeros are left out.
    """
    first, end, quotas, total = map(col, ("first", "end", "quotas", "total"))
    all_items = aggregate(quotas, lit(0).cast("long"), lambda a, b: a + b)
    nodes = totals.select(
        all_items.alias("total"),
        inline(array(make_struct(first=0, end=shards, quotas=quotas))),
    )

    def items_before(shard: Column) -> Column:
        return _int_div(total * shard, lit(shards))

    def halves(drawn: Column) -> Column:
        rest = zip_with(quotas, drawn, lambda quota, taken: quota - taken)
        return array(
            make_struct(first=first, end=middle, quotas=drawn),
            make_struct(first=middle, end=end, quotas=rest),
        )

    middle = shiftright(first + end, 1)
    draws = items_before(middle) - items_before(first)
    children = bind(
        multivariate_hypergeometric(quotas, draws, xxhash64(lit(seed), first, end)),
        halves,
    )
    for level in range(1, (shards - 1).bit_length() + 1):
        nodes = nodes.select(total, inline(children)).where(first < end)
        if level % _LEVELS_PER_STAGE == 0:
            nodes = nodes.repartition(
                totals.sparkSession.sparkContext.defaultParallelism, first
            )
    return nodes.select(
        first.alias("shard"), posexplode(quotas).alias("kind", "count")
    ).where("count > 0")


def multivariate_hypergeometric(counts: Column, draws: Column, key: Column) -> Column:
    """How many of each kind are among ``draws`` items taken from ``counts`` without replacement.

    The draws are split between the two halves of the kinds, and again within each. ``key`` decides the outcome.
    """
    kinds = size(counts)

    def split(totals: Column) -> Column:
        def items_before(kind: Column) -> Column:
            return coalesce(get(totals, F.least(kind, kinds) - 1), lit(0))

        def halve(shares: Column, half: Column) -> Column:
            def between_halves(share: Column, group: Column) -> Column:
                start, middle, end = (
                    items_before((2 * group + step) * half) for step in range(3)
                )
                left = hypergeometric(
                    end - start, middle - start, share, xxhash64(key, half, group)
                )
                return bind(left, lambda drawn: array(drawn, share - drawn))

            return flatten(transform(shares, between_halves))

        levels = sequence(log2(greatest(kinds, lit(1))).cast("int"), lit(0))
        return aggregate(
            transform(levels, power_of_two), array(draws.cast("long")), halve
        )

    return F.slice(bind(prefix_scan(counts, operator.add), split), 1, kinds)


def hypergeometric(
    population: Column, marked: Column, draws: Column, key: Column
) -> Column:
    """How many marked items are among ``draws`` taken from ``population`` without replacement.

    Each outcome's log-probability follows from its neighbour's, and the greatest after adding Gumbel noise wins. The
    outcomes tried span ten standard deviations and more on either side; all others together are rarer than 1e-20.
    """

    def sample(urn: Column) -> Column:
        good = urn["marked"]
        bad = urn["population"] - urn["marked"]
        taken = urn["draws"]
        mean = taken.cast("double") * good / greatest(urn["population"], lit(1))
        reach = 10 * sqrt(mean) + 40
        least = greatest(lit(0), taken - bad, floor(mean - reach))
        most = F.least(good, taken, ceil(mean + reach))

        def consider(state: Column, outcome: Column) -> Column:
            uniform = (
                shiftrightunsigned(xxhash64(urn["key"], outcome), 12) + 0.5
            ) / 2.0**52
            contender = make_struct(
                merit=state["log_weight"] - log(-log(uniform)), outcome=outcome
            )
            odds = (
                (good - outcome)
                / (outcome + 1)
                * (taken - outcome)
                / (bad - taken + outcome + 1)
            )
            next_weight = state["log_weight"] + coalesce(log(odds), lit(0.0))
            return make_struct(
                log_weight=next_weight, best=greatest(state["best"], contender)
            )

        start = make_struct(
            log_weight=0.0, best=make_struct(merit=float("-inf"), outcome=least)
        )
        return aggregate(sequence(least, most), start, consider)["best"]["outcome"]

    return bind(
        make_struct(population=population, marked=marked, draws=draws, key=key), sample
    )


def _int_div(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, divisor)
