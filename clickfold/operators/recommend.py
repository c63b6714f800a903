"""Listings that best match what a user clicked before.

A listing's score depends only on its job title, discipline and city, so
offers with equal attributes are scored once. For each user the offers are
found through lists by title, discipline and city, those with most clicks
first. The search ends when enough listings score higher than any offer that
is on none of the lists read so far. Only the chosen offers are then joined
with their listings, and of each only as many as the user can need.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import id_text
from ..session import ship_library

ATTRIBUTES = ["job_title", "discipline", "city"]
#: Offers sent to the tasks at a time, 48 bytes each. More offers take more passes over the users.
OFFERS = 1_000_000
#: Listings of an offer that are joined together.
BLOCK = 16


class OfferLists:
    """A block of offers with a list for each attribute value. ``columns`` are the offer's key, its attributes' keys, its size and smallest id."""

    def __init__(self, columns: list[np.ndarray]):
        self.key, self.values, self.size, self.low = columns[0], columns[1:4], columns[4], columns[5]
        self.lists = []
        for values in self.values:
            order = np.argsort(values, kind="stable")
            known, starts = np.unique(values[order], return_index=True)
            self.lists.append(dict(zip(known.tolist(), np.split(order, starts[1:]))))

    def best(self, seen: list[dict], count: int) -> list[tuple[int, int, int]]:
        """(offer key, score, listings needed of it) that surely hold the user's ``count`` best new listings of this block.

        ``seen`` holds the offers that the user clicked: offer, attribute keys, clicks and distinct listings.
        """
        scores = [{}, {}, {}]
        for offer in seen:
            for own, name in zip(scores, ATTRIBUTES):
                own[offer[name]] = own.get(offer[name], 0) + offer["clicks"]
        visited = {offer["offer"]: offer["listings"] for offer in seen}
        lists = [sorted(own.items(), key=lambda entry: -entry[1]) for own in scores]
        at, found, total, new = [0, 0, 0], np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
        while True:
            heads = [own[i][1] if i < len(own) else 0 for own, i in zip(lists, at)]
            if not any(heads) or new[total > sum(heads)].sum() >= count:
                break
            kind = int(np.argmax(heads))
            more = self.lists[kind].get(lists[kind][at[kind]][0])
            at[kind] += 1
            if more is not None:
                more = np.setdiff1d(more, found)
                found = np.concatenate([found, more])
                total = np.concatenate([total, sum(np.fromiter((own.get(v, 0) for v in values[more].tolist()), np.int64, len(more)) for own, values in zip(scores, self.values))])
                new = np.concatenate([new, self.size[more] - np.fromiter((visited.get(k, 0) for k in self.key[more].tolist()), np.int64, len(more))])
        open_ = new > 0
        found, total, new = found[open_], total[open_], new[open_]
        order = np.lexsort((self.low[found], -total))
        chosen, held, level, untouched = [], 0, None, 0
        for i in order.tolist():
            if total[i] != level:
                if held >= count:
                    break
                level, untouched = total[i], 0
            if untouched == count:
                continue  # that many offers of this score have a smaller id to give
            key = int(self.key[found[i]])
            before = visited.get(key, 0)
            chosen.append((key, int(total[i]), count + before))
            held, untouched = held + int(new[i]), untouched + (not before)
        return chosen


def recommend(clicks: DataFrame, listings: DataFrame, users: DataFrame, count: int = 10) -> DataFrame:
    """Each user's ``count`` best listings without a click of theirs: user_id, rank, listing_id, score.

    The score is the number of the user's clicks on listings with the same job
    title, plus those with the same discipline, plus those in the same city.
    Listings without any such click aren't recommended; of equal ones the
    smaller id comes first. ``clicks`` needs user_id and listing_id as text.
    """
    spark = clicks.sparkSession
    ship_library(spark)
    keyed = listings.select("listing_id", F.xxhash64(*ATTRIBUTES).alias("offer"), *[F.xxhash64(F.lit(name), name).alias(name) for name in ATTRIBUTES])
    visits = clicks.where("user_id is not null and listing_id is not null").groupBy("user_id", F.col("listing_id").alias("visited")).agg(F.count("*").alias("clicks"))
    visits = visits.join(users.select(id_text("user_id").alias("user_id")), "user_id", "left_semi")
    seen = visits.join(keyed, F.col("visited") == id_text("listing_id")).groupBy("user_id", "offer", *ATTRIBUTES).agg(
        F.sum("clicks").alias("clicks"), F.count("*").alias("listings"))
    seen = seen.groupBy("user_id").agg(F.collect_list(F.struct("offer", *ATTRIBUTES, "clicks", "listings")).alias("seen"))

    offers = keyed.groupBy("offer", *ATTRIBUTES).agg(F.count("*").alias("size"), F.min("listing_id").alias("low"))
    chosen, last = None, None
    while True:
        block = (offers if last is None else offers.where(F.col("offer") > last)).orderBy("offer").limit(OFFERS).toArrow()
        if chosen is None or block.num_rows:
            part = seen.mapInArrow(best_offers([column.to_numpy() for column in block.columns], count), "user_id string, offer long, score long, needed long")
            chosen = part if chosen is None else chosen.unionAll(part)
        if block.num_rows < OFFERS:
            break
        last = block.column(0)[-1].as_py()

    place = F.row_number().over(Window.partitionBy("offer").orderBy("listing_id")) - 1
    placed = keyed.select("offer", "listing_id").withColumn("block", F.floor(place / BLOCK))
    wanted = chosen.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("needed") - 1) / BLOCK))))
    candidates = wanted.join(placed, ["offer", "block"]).join(
        visits.select(F.col("user_id"), F.col("visited")), (wanted["user_id"] == visits["user_id"]) & (id_text("listing_id") == F.col("visited")), "left_anti")
    rank = F.row_number().over(Window.partitionBy("user_id").orderBy(F.desc("score"), "listing_id"))
    return candidates.withColumn("rank", rank).where(F.col("rank") <= count).select("user_id", "rank", "listing_id", F.col("score").cast("double").alias("score"))


def best_offers(columns: list[np.ndarray], count: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists = OfferLists(columns)
        for batch in batches:
            rows = [(user, *one) for user, seen in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()) for one in lists.best(seen, count)]
            parts = list(zip(*rows)) or [(), (), (), ()]
            yield pa.RecordBatch.from_arrays([pa.array(parts[0], pa.string()), *[pa.array(part, pa.int64()) for part in parts[1:]]], names=["user_id", "offer", "score", "needed"])

    return run
