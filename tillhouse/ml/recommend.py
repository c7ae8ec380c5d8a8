"""Product recommendations based on sequences of user interactions.

The model is a set of association rules. The score of A -> B is B's share of the products that users
interact with just before or after A on the same day. Only neighbours in time are paired, so training is
linear in the number of events, and scoring joins on rules instead of cross joining users and products.
"""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    inline,
    isnotnull,
    isnull,
    lead,
    least,
    lit,
    nth_value,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillhouse.functions.times import day_of
from tillhouse.operators.events import is_event_type, latest_time, purchases
from tillhouse.operators.grouping import estimate_task_count
from tillhouse.operators.joins import (
    fits_broadcast,
    hot_keys,
    join_null_safe,
    lookup_join,
    prefilter_by_keys,
)
from tillhouse.operators.running import with_position
from tillhouse.operators.sequence import event_sequence
from tillhouse.schemas import CART, PURCHASE
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import materialize
from tillhouse.sources.store import TableStore

RECOMMENDATIONS = "recommendations"
HITS = "recommendation_hits"

PAIR = ("user_id", "product_id")
LIST_LENGTH = 10

_USER_DAY = ("user_id", "day")
# Number of preceding and following products that each product is paired with.
_NEIGHBOURS = 2
# Score bonus for a product the user has interacted with, added again if they have added it to their cart.
_INTEREST_BONUS = 0.05
# The bestseller ranking is joined to buyers in pages of this many products; nearly all need only the first page.
_SHELF_SIZE = 16
# Scores are summed as fixed-point integers, so sums are order-independent and ties break deterministically.
_SCORE_UNITS = 10**11
# Rules below this score are weak. A product can have any number of weak rules, but a bounded number of strong ones.
_FAINT_SCORE = 1 / 1024
# Above this many candidates, applying all of a buyer's weak rules is cheaper than looking them up per candidate.
_MAX_CONTENDERS = 256
_RULES_PER_BUNDLE = 256
# Approximate number of packed candidates that use as much memory as one event row.
_VOTES_PER_ROW = 2

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RuleThresholds:
    """Thresholds for a product pair to become a rule. The number of rules per product is not capped.

    The pair must co-occur at least `min_support` times, `min_lift` times as often as expected under
    independence, and with a likelihood-ratio statistic of at least `min_significance` (10.83 is p = 0.001).
    """

    min_support: int = 2
    min_lift: float = 2.0
    min_significance: float = 10.83

    def passed(self, observed: Column, expected: Column) -> Column:
        significance = 2 * (observed * F.log(observed / expected) - observed + expected)
        return (
            (observed >= self.min_support)
            & (observed >= self.min_lift * expected)
            & (significance >= self.min_significance)
        )


def _transitions_by_window(interactions: DataFrame) -> DataFrame:
    window = Window.partitionBy(*_USER_DAY).orderBy("event_time", "product_id")
    following = array(
        *(lead("product_id", offset + 1).over(window) for offset in range(_NEIGHBOURS))
    )
    return (
        interactions.withColumn("next", following)
        .select("product_id", explode("next").alias("next"))
        .dropna()
    )


def _transitions_by_self_join(interactions: DataFrame) -> DataFrame:
    sequenced = materialize(event_sequence(interactions, _USER_DAY).drop("event_time"))
    preceding_seq = explode(sequence(col("seq") - _NEIGHBOURS, col("seq") - 1))
    following = sequenced.select(
        *_USER_DAY, preceding_seq.alias("seq"), col("product_id").alias("next")
    )
    return sequenced.join(following, [*_USER_DAY, "seq"]).select("product_id", "next")


def count_transitions(interests: DataFrame) -> DataFrame:
    """Count how often `product_id` and `suggested` are neighbours within a user-day, in either order.

    Most user-days use a single window. Hot keys, such as crawlers, use a self-join on sequence numbers, which
    `event_sequence` assigns without a single-task sort. Each pair is counted and materialized once, then mirrored.
    """
    interactions = interests.select(
        *PAIR, day_of("last_time").alias("day"), col("last_time").alias("event_time")
    ).dropna()
    hot_user_days = hot_keys(interactions, _USER_DAY)
    is_hot_key = xxhash64(*_USER_DAY).isin(list(hot_user_days))
    num_partitions = estimate_task_count(interests.sparkSession, interests.count())
    transitions = _transitions_by_window(
        interactions.where(~is_hot_key).repartition(num_partitions, *_USER_DAY)
    )
    if hot_user_days:
        transitions = transitions.unionByName(
            _transitions_by_self_join(interactions.where(is_hot_key))
        )
    pair_keys = least(*transitions.columns).alias("low"), greatest(
        *transitions.columns
    ).alias("high")
    both_directions = [
        struct(col(a).alias("product_id"), col(b).alias("suggested"))
        for a, b in [("low", "high"), ("high", "low")]
    ]
    return materialize(transitions.groupBy(*pair_keys).count()).select(
        inline(array(*both_directions)), "count"
    )


def mine_association_rules(
    transitions: DataFrame, thresholds: RuleThresholds = RuleThresholds()
) -> DataFrame:
    """Score the `count_transitions` pairs that meet `thresholds`. A product's scores sum to at most 1."""
    totals = materialize(
        transitions.groupBy("product_id").agg(
            F.sum("count").cast("double").alias("own_steps")
        )
    )
    pairs = lookup_join(
        transitions.where(col("count") >= thresholds.min_support),
        totals,
        ["product_id"],
    )
    pairs = lookup_join(
        pairs,
        totals.toDF("suggested", "other_steps"),
        ["suggested"],
        skew_like=transitions,
    )
    expected = (
        col("own_steps") * col("other_steps") / totals.agg(F.sum("own_steps")).scalar()
    )
    rules = pairs.where(thresholds.passed(col("count"), expected))
    return rules.select(
        "product_id", "suggested", (col("count") / col("own_steps")).alias("score")
    )


def _quantize_scores(scored: DataFrame) -> DataFrame:
    return scored.withColumn("units", floor(col("score") * _SCORE_UNITS)).drop("score")


def _bestseller_candidates(interests: DataFrame, buyers: DataFrame) -> DataFrame:
    """Return packed candidates per buyer: the top `needed` products by buyer count, scored by share of all buyers."""
    products = interests.groupBy("product_id").agg(
        (-count_if("bought")).alias("minus_buyers")
    )
    num_buyers, max_needed = buyers.agg(count("*"), F.max("needed")).first()
    ranked = with_position(products, ["minus_buyers", "product_id"]).where(
        col("position") < lit(max_needed)
    )
    pages = (
        _quantize_scores(
            ranked.withColumn("score", -col("minus_buyers") / max(num_buyers, 1))
        )
        .groupBy(floor(col("position") / _SHELF_SIZE).alias("shelf"))
        .agg(
            sort_array(collect_list(struct("position", "product_id", "units"))).alias(
                "stock"
            )
        )
    )
    buyer_pages = buyers.withColumn(
        "shelf", explode(sequence(lit(0), floor((col("needed") - 1) / _SHELF_SIZE)))
    )
    slice_length = least(
        col("needed") - col("shelf") * _SHELF_SIZE, lit(_SHELF_SIZE)
    ).cast("int")
    return (
        lookup_join(buyer_pages, pages, ["shelf"], "inner")
        .withColumn("stock", F.slice("stock", 1, slice_length))
        .select("user_id", col("stock.product_id").alias("products"), "stock.units")
    )


def _pack_rules(rules: DataFrame) -> DataFrame:
    """Pack each product's rules into short arrays of `products` and score `units` to reduce shuffle size."""
    bucket_counts = rules.groupBy("product_id").agg(
        ceil(count("*") / _RULES_PER_BUNDLE).alias("bundles")
    )
    bucket = pmod(F.hash("suggested"), coalesce("bundles", lit(1)))
    return materialize(
        lookup_join(rules, bucket_counts.where(col("bundles") > 1), ["product_id"])
        .groupBy("product_id", bucket)
        .agg(collect_list(struct("suggested", "units")).alias("rules"))
        .select("product_id", col("rules.suggested").alias("products"), "rules.units")
    )


def _pack_candidates(candidates: DataFrame) -> DataFrame:
    """Wrap each candidate in single-element arrays to match the format of `_pack_rules`."""
    return candidates.select(
        "user_id", array("product_id").alias("products"), array("units").alias("units")
    )


@dataclass(frozen=True)
class Recommender:
    """Ranks the top N products each buyer has not bought yet: `user_id`, `place`, `product_id`, `score`."""

    interests: DataFrame
    buyers: DataFrame
    rules: DataFrame
    bestsellers: DataFrame
    length: int
    crawlers: list[int]

    @classmethod
    def fit(
        cls,
        events: DataFrame,
        length: int = LIST_LENGTH,
        thresholds: RuleThresholds = RuleThresholds(),
    ) -> "Recommender":
        """Learn rules and bestsellers from events with a non-null `user_id` and `product_id`."""
        interests = materialize(
            events.where(isnotnull("user_id") & isnotnull("product_id"))
            .groupBy(*PAIR)
            .agg(
                F.max("event_time").alias("last_time"),
                (count_if(is_event_type(CART)) > 0).alias("carted"),
                (count_if(is_event_type(PURCHASE)) > 0).alias("bought"),
            )
        )
        # Enough bestsellers to fill a list even if they include every product the buyer has already bought.
        num_needed = (count("*") + length).alias("needed")
        buyers = materialize(
            interests.where("bought").groupBy("user_id").agg(num_needed)
        )
        rules, bestsellers, crawlers = run_concurrently(
            events.sparkSession,
            lambda: materialize(
                mine_association_rules(count_transitions(interests), thresholds)
            ),
            lambda: _bestseller_candidates(interests, buyers),
            lambda: list(hot_keys(interests, ["user_id"])),
        )
        return cls(interests, buyers, rules, bestsellers, length, crawlers)

    def recommend(self) -> DataFrame:
        """Rank products for each buyer by the sum of matching rule scores, interest bonus and popularity.

        A popular product has too many users and weak rules to join them all. Weak rules are therefore applied
        last, and only where they can change a list or its scores. The result is the same as applying every rule.
        """
        history = self._history()
        is_weak = col("score") < _FAINT_SCORE
        strong_rules, weak_rules = (
            _quantize_scores(self.rules.where(condition))
            for condition in (~is_weak, is_weak)
        )
        rule_candidates, num_candidates = self._follow(history, strong_rules)
        bonuses = history.select(
            *PAIR, ((col("carted").cast("int") + 1) * _INTEREST_BONUS).alias("score")
        )
        candidates = rule_candidates.unionByName(
            _pack_candidates(_quantize_scores(bonuses))
        ).unionByName(self.bestsellers)
        num_candidates += self.interests.count()
        if weak_rules.isEmpty():
            return self._tally(candidates, num_candidates, self._best)

        max_weak_scores = materialize(
            weak_rules.groupBy("product_id").agg(F.max("units").alias("units"))
        )
        antecedents = materialize(
            lookup_join(history.select(*PAIR), max_weak_scores, ["product_id"], "inner")
        )
        max_gains = (
            antecedents.groupBy("user_id")
            .agg(F.sum("units").alias("units"))
            .withColumn("product_id", lit(None))
        )
        shortlist = materialize(
            self._tally(
                candidates.unionByName(_pack_candidates(max_gains)),
                num_candidates,
                self._contenders,
            )
        )
        return self._settle(shortlist, antecedents.drop("units"), weak_rules)

    def most_bought(self) -> DataFrame:
        """Return the popularity baseline: products ranked by buyer count, with ties broken by lowest ID."""
        return self._tally(self.bestsellers, 0, self._best)

    def _history(self) -> DataFrame:
        """Return the buyers' interests. If the join needs a shuffle, materialize the result to avoid repeating it."""
        interests = self.interests.select(*PAIR, "carted")
        buyers = self.buyers.select("user_id")
        if fits_broadcast(buyers):
            return interests.join(broadcast(buyers), "user_id", "left_semi")
        return materialize(lookup_join(interests, buyers, ["user_id"], "left_semi"))

    def _follow(self, history: DataFrame, rules: DataFrame) -> tuple[DataFrame, int]:
        """Apply `rules` to `history`, returning the packed candidates and their count once exploded."""
        packed_rules = _pack_rules(rules)
        fanout = history.groupBy("product_id").count().join(packed_rules, "product_id")
        num_candidates = fanout.agg(F.sum(col("count") * size("units"))).first()[0] or 0
        return (
            lookup_join(
                history.select(*PAIR), packed_rules, ["product_id"], "inner"
            ).drop("product_id"),
            num_candidates,
        )

    def _tally(
        self,
        candidates: DataFrame,
        num_candidates: int,
        selector: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Sum `units` per buyer and unpurchased product, then apply `selector` to the totals.

        `num_candidates` estimates the exploded row count beyond one full list per buyer. Each buyer's candidates
        are exploded, summed and ranked in one task. Only crawlers (hot keys) are also partitioned by product.
        """
        purchased = _pack_candidates(
            self.interests.where("bought").withColumn("units", lit(0))
        )
        candidates = candidates.unionByName(
            purchased.withColumn("bought", lit(True)), allowMissingColumns=True
        )

        def sum_scores(df: DataFrame) -> DataFrame:
            return (
                df.select("user_id", "bought", inline(arrays_zip("products", "units")))
                .groupBy("user_id", col("products").alias("product_id"))
                .agg(F.sum("units").alias("units"), count("bought").alias("bought"))
                .where(col("bought") == 0)
            )

        num_candidates += self.buyers.agg(F.sum("needed")).first()[0] or 0
        num_partitions = estimate_task_count(
            candidates.sparkSession, num_candidates // _VOTES_PER_ROW
        )
        is_crawler = xxhash64("user_id").isin(self.crawlers)
        selected = selector(
            sum_scores(
                candidates.where(~is_crawler).repartition(num_partitions, "user_id")
            )
        )
        return (
            selected.unionByName(selector(sum_scores(candidates.where(is_crawler))))
            if self.crawlers
            else selected
        )

    def _best(self, scores: DataFrame) -> DataFrame:
        rank_window = Window.partitionBy("user_id").orderBy(desc("units"), "product_id")
        rank = row_number().over(rank_window).alias("place")
        score = (col("units") / _SCORE_UNITS).alias("score")
        return scores.select("user_id", rank, "product_id", score).where(
            col("place") <= self.length
        )

    def _contenders(self, scores: DataFrame) -> DataFrame:
        """Shortlist the products that could reach the top N given the buyer's maximum gain from weak rules.

        That upper bound is passed in the row with a null `product_id`. A list is flagged `open` if even an
        unscored product could qualify, or if the shortlist exceeds `_MAX_CONTENDERS`.
        """
        units = col("units")
        cutoff = col("bar")
        is_bound_row = isnull("product_id")
        buyer_window = Window.partitionBy("user_id").rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        rank_window = buyer_window.orderBy(is_bound_row, units.desc())
        nth_score = coalesce(
            nth_value(when(~is_bound_row, units), self.length).over(rank_window), lit(0)
        )
        max_gain = F.max(when(is_bound_row, units).otherwise(0)).over(rank_window)
        shortlist = scores.withColumn("bar", nth_score - max_gain).where(
            (cutoff <= 0) | (~is_bound_row & (units >= cutoff))
        )
        is_open = (cutoff <= 0) | (count("*").over(buyer_window) > _MAX_CONTENDERS)
        return shortlist.select(*PAIR, "units", is_open.alias("open"))

    def _settle(
        self, shortlist: DataFrame, antecedents: DataFrame, weak_rules: DataFrame
    ) -> DataFrame:
        """Apply the `weak_rules` of `antecedents` and rank: in full for `open` lists, otherwise only to `shortlist`."""
        open_users = shortlist.where("open").select("user_id").distinct()
        rule_candidates, num_candidates = self._follow(
            lookup_join(antecedents, open_users, ["user_id"], "left_semi"), weak_rules
        )
        lookup_keys = (
            shortlist.where(~col("open"))
            .groupBy("user_id")
            .agg(collect_list("product_id").alias("suggested"))
        )
        lookup_keys = antecedents.join(lookup_keys, "user_id").withColumn(
            "suggested", explode("suggested")
        )
        matched_rules = lookup_join(
            lookup_keys, weak_rules, ["product_id", "suggested"], "inner"
        )
        gains = (
            matched_rules.groupBy("user_id", "suggested")
            .agg(F.sum("units"))
            .toDF(*PAIR, "units")
        )
        shortlist_scores = gains.unionByName(shortlist.drop("open").dropna())
        return self._tally(
            rule_candidates.unionByName(_pack_candidates(shortlist_scores)),
            num_candidates,
            self._best,
        )


def hit_report(
    recommendations_by_model: Mapping[str, DataFrame],
    history: DataFrame,
    holdout: DataFrame,
) -> DataFrame:
    """Count known buyers' first-time product purchases in `holdout`, and how many each model recommended."""
    train_pairs = purchases(history).select(*PAIR).dropna().distinct()
    holdout_pairs = (
        purchases(holdout)
        .where(col("event_time") > latest_time(history))
        .select(*PAIR)
        .dropna()
        .distinct()
    )
    new_pairs = holdout_pairs.join(train_pairs, list(PAIR), "left_anti")
    test_pairs = materialize(
        join_null_safe(
            new_pairs,
            train_pairs.select("user_id").distinct(),
            ["user_id"],
            "left_semi",
        )
    )
    reports = [
        test_pairs.join(
            prefilter_by_keys(recommendations, test_pairs.select("user_id")),
            list(PAIR),
            "left",
        ).select(
            lit(name).alias("lists"),
            count("*").alias("test_pairs"),
            count("place").alias("hits"),
        )
        for name, recommendations in recommendations_by_model.items()
    ]
    return reduce(DataFrame.unionByName, reports)


def publish_recommendations(
    store: TableStore, history: DataFrame, holdout: DataFrame
) -> None:
    """Write recommendations trained only on `history`, plus model and baseline hit counts on `holdout`."""
    recommender = Recommender.fit(history)
    with store.transaction() as tx:
        tx.replace(RECOMMENDATIONS, recommender.recommend())
        recommendations_by_model = {
            "model": tx.read(RECOMMENDATIONS),
            "most_bought": recommender.most_bought(),
        }
        tx.replace(HITS, hit_report(recommendations_by_model, history, holdout))
    for name, test_pairs, hits in store.read(HITS).collect():
        log.info("%s lists hold %d of %d first-time purchases", name, hits, test_pairs)
