"""A training mix with a token share for each source, preferring texts that it has not used yet.

Copies of a text can lie in several sources. Documents are grouped by the set of sources that
hold their text, and a flow routes each group's words to the sources' quotas. Using a group's
words again costs more each time, so quotas are filled with fresh texts before repeated ones.

Within a group, one document of every text comes first. The texts lie on a circle in a seeded
order, and each source takes them from where the one before it ended, so that no text is taken
again before all are taken. Further copies in a source follow after these.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict, deque
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigilframe.llm.texts import stored

#: A group's words cost more from each of these multiples of its distinct words on.
COST_STEPS = (1, 2, 3, 4, 6, 8, 16)


def source_targets(sizes: dict[str | None, int], weights: Sequence[float], share: float, most: float) -> dict[str | None, float]:
    """Words for each source: ``share`` of all words dealt by weight, at most ``most`` times its own.

    Weights go to the sources in code point order, null last, again and again. What a source
    cannot take is dealt to the others by weight until none is above its limit.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    targets: dict[str | None, float] = {}
    left = share * sum(sizes.values())
    while open_ := [s for s in order if s not in targets]:
        unit = max(left, 0.0) / sum(weight[s] for s in open_)
        full = [s for s in open_ if unit * weight[s] > most * sizes[s]]
        targets |= {s: most * sizes[s] for s in full} if full else {s: unit * weight[s] for s in open_}
        left -= sum(most * sizes[s] for s in full)
    return targets


def route(fresh: dict[str, int], limits: dict[tuple[str, str | None], int], quotas: dict[str | None, int]) -> dict[tuple[str, str | None], int]:
    """Cheapest flow of words from groups to sources that fills the quotas as far as the limits allow.

    The cost of a group's words rises in steps that are alike for all groups. So a cheapest flow
    comes from a largest flow within the first step, enlarged within each later one; rerouting
    earlier words never takes capacity from a group that already gave it.
    """
    flow = dict.fromkeys(limits, 0)
    groups_of, sources_of = defaultdict(list), defaultdict(list)
    for group, source in limits:
        groups_of[source].append(group)
        sources_of[group].append(source)
    room, given = dict(quotas), dict.fromkeys(fresh, 0)
    for step in (*COST_STEPS, None):
        spare = {g: (sum(limits[g, s] for s in sources_of[g]) if step is None else step * fresh[g]) - given[g] for g in fresh}
        # Straight to sources with room first, as most words go.
        for group, source in limits:
            amount = min(spare[group], room[source], limits[group, source] - flow[group, source])
            if amount > 0:
                flow[group, source] += amount
                spare[group] -= amount
                given[group] += amount
                room[source] -= amount
        while any(n > 0 for n in room.values()):
            # Breadth first from all groups with words to spare to a source with room.
            came: dict[tuple[str, str | None], tuple | None] = {("group", g): None for g in fresh if spare[g] > 0}
            queue, end = deque(came), None
            while queue and end is None:
                kind, name = node = queue.popleft()
                if kind == "group":
                    following = [("source", s) for s in sources_of[name] if flow[name, s] < limits[name, s]]
                elif room[name] > 0:
                    end = node
                    break
                else:
                    following = [("group", g) for g in groups_of[name] if flow[g, name] > 0]
                for other in following:
                    if other not in came:
                        came[other] = node
                        queue.append(other)
            if end is None:
                break
            path = [end]
            while came[path[-1]] is not None:
                path.append(came[path[-1]])
            path.reverse()
            hops = list(zip(path, path[1:], strict=False))
            amount = min(spare[path[0][1]], room[end[1]], *(limits[a[1], b[1]] - flow[a[1], b[1]] if a[0] == "group" else flow[b[1], a[1]] for a, b in hops))
            for a, b in hops:
                if a[0] == "group":
                    flow[a[1], b[1]] += amount
                else:
                    flow[b[1], a[1]] -= amount
            spare[path[0][1]] -= amount
            given[path[0][1]] += amount
            room[end[1]] -= amount
    return flow


def share_starts(shares: Sequence[int], line: int, bounds: Sequence[int]) -> list[int]:
    """Where each share of a circle of texts starts: at the first text after the end of the one before.

    ``line`` is the length of the circle, and ``bounds`` has the places where texts start, in order.
    """
    starts, at = [], 0
    for share in shares:
        starts.append(at)
        end = (at + share) % max(line, 1)
        after = bisect_left(bounds, end)
        at = bounds[after] if after < len(bounds) else 0
    return starts


def _row_key(doc_id: Column, content: Column, source: Column) -> Column:
    """Tells rows apart that share an id or have none; the content between them keeps a null id from looking like a null source."""
    return F.xxhash64(doc_id, content, source)


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0, seed: int = 0,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """One row for each document: ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``, ``row_key``.

    ``size`` counts the words of the text, ``source_size`` those of its source, ``target`` is
    what the mix takes from the source and ``taken`` what it takes from the document, repeats
    counted. ``row_key`` is alike only for rows with the same id, text and source. Only the document at which a group's share ends is taken in part: its first words.

    A null source is a source like others. A null or empty text has no words and gives none.
    Repeated rows are documents of their own; those equal in all columns may change places.
    The driver holds one number for each source of each set of sources that share a text, and the
    places of the texts near which one source's share of such a set ends.
    """
    text = F.coalesce(docs[text_col], F.lit(""))
    rows = stored(docs.select(
        docs[id_col].alias("doc_id"), docs[source_col].alias("source"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("size"), F.xxhash64(text).alias("content"),
        F.monotonically_increasing_id().alias("row"),
    ), "source_mix")

    by_id = F.xxhash64("doc_id", F.lit(seed))
    texts = rows.groupBy("content", "source").agg(
        F.sum("size").alias("words"), F.max("size").alias("size"), F.count("*").alias("copies"), F.min(F.struct(by_id, "doc_id", "row"))["row"].alias("first_row"),
    ).groupBy("content").agg(F.max("size").alias("size"), F.sum("copies").alias("copies"), F.sort_array(F.collect_list(F.struct("source", "words", "first_row"))).alias("members"))
    groups = texts.select("content", "size", "copies", F.to_json("members.source", {"ignoreNullFields": "false"}).alias("group"), F.explode("members").alias("member")).select(
        "content", "size", "copies", "group", "member.*")
    cells = groups.groupBy("group", "source").agg(F.sum("words").alias("words"), F.sum("size").alias("fresh"), F.max("size").alias("longest")).collect()
    cells.sort(key=lambda c: (c.group, c.source is None, c.source or ""))

    sizes: dict[str | None, int] = defaultdict(int)
    for cell in cells:
        sizes[cell.source] += cell.words
    fresh = {c.group: c.fresh for c in cells}
    targets = source_targets(sizes, weights, share, most)
    flow = route(fresh, {(c.group, c.source): int(most * c.words) for c in cells}, {s: round(t) for s, t in targets.items()})

    # Documents in seeded order, summed up by block first so that no task sees a whole group.
    repeated = groups.where("copies > 1").select(F.col("content").alias("text_content"), F.col("source").alias("text_source"), F.col("group").alias("text_group"), "first_row")
    placed = rows.join(repeated, (rows.content == repeated.text_content) & rows.source.eqNullSafe(repeated.text_source), "left").select(
        "doc_id", "source", "size", "content", "row", F.coalesce(F.col("row") == F.col("first_row"), F.lit(True)).alias("is_first"),
        F.coalesce("text_group", F.to_json(F.array("source"), {"ignoreNullFields": "false"})).alias("group"))
    placed = placed.withColumn("order", F.when(F.col("is_first"), F.xxhash64("content", F.lit(seed))).otherwise(by_id)).withColumn("block", F.shiftright("order", 52))
    earlier = Window.partitionBy("block_group", "block_source", "block_first").orderBy("block_no").rowsBetween(Window.unboundedPreceding, -1)
    blocks = placed.groupBy(F.col("group").alias("block_group"), F.col("source").alias("block_source"), F.col("is_first").alias("block_first"), F.col("block").alias("block_no")).agg(
        F.sum("size").alias("words_in")).withColumn("before_block", F.coalesce(F.sum("words_in").over(earlier), F.lit(0)))
    within = Window.partitionBy("group", "source", "is_first", "block").orderBy("order", "content", "doc_id", "row").rowsBetween(Window.unboundedPreceding, -1)
    placed = placed.withColumn("before", F.coalesce(F.sum("size").over(within), F.lit(0)))
    placed = stored(placed.join(blocks, (placed.group == blocks.block_group) & placed.source.eqNullSafe(blocks.block_source) & (placed.is_first == blocks.block_first) & (placed.block == blocks.block_no)).select(
        "doc_id", "source", "size", "content", "group", "is_first", (F.col("before_block") + F.col("before")).alias("place")), "source_mix_places")

    # The texts of a group lie at the same places in all of its sources. Each share may start later
    # than the sum of those before it, by less than a text for each of them.
    members: dict[str, list] = defaultdict(list)
    for cell in cells:
        members[cell.group].append(cell)
    shares = {g: [min(flow[g, c.source], fresh[g]) for c in of] for g, of in members.items()}
    ends = [(g, of[0].source, fresh[g], end, (i + 1) * of[0].longest)
            for g, of in members.items() if len(of) > 1 and fresh[g] for i, end in enumerate(accumulate(shares[g][:-1]))]
    bounds: dict[str, list[int]] = defaultdict(list)
    if ends:
        near = F.broadcast(rows.sparkSession.createDataFrame(ends, "end_group string, end_source string, line long, end long, reach long"))
        here = (F.col("group") == F.col("end_group")) & F.col("source").eqNullSafe(F.col("end_source")) & (F.pmod(F.col("place") - F.col("end"), F.col("line")) <= F.col("reach"))
        for bound in placed.where("is_first AND size > 0").join(near, here).select("group", "place").distinct().orderBy("place").collect():
            bounds[bound.group].append(bound.place)
    starts = {(g, c.source): start for g, of in members.items() for c, start in zip(of, share_starts(shares[g], fresh[g], bounds[g]), strict=True)}

    # The plan has a row for each group and source, as the driver has.
    plan = rows.sparkSession.createDataFrame(
        [(c.group, c.source, c.words, fresh[c.group], starts[c.group, c.source], flow[c.group, c.source], sizes[c.source], float(targets[c.source])) for c in cells],
        "plan_group string, plan_source string, words long, line long, start long, quota long, source_size long, target double")
    planned = placed.join(F.broadcast(plan), (F.col("group") == F.col("plan_group")) & F.col("source").eqNullSafe(F.col("plan_source")))
    before = F.when(F.col("is_first"), F.pmod(F.col("place") - F.col("start"), F.greatest("line", F.lit(1)))).otherwise(F.col("line") + F.col("place"))
    rounds = F.when(F.col("words") > 0, F.floor(F.col("quota") / F.col("words"))).otherwise(0)
    taken = rounds * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), F.col("quota") - rounds * F.col("words") - before))
    return planned.select("doc_id", "size", "source_size", "target", taken.cast("long").alias("taken"), _row_key(F.col("doc_id"), F.col("content"), F.col("source")).alias("row_key"))


def apply_mix(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """The documents that ``mix`` takes, whole, as many times as comes nearest to the words that it takes.

    ``docs`` has the columns that ``mix_sources`` read under their usual names, ``doc_id``, ``text``
    and ``source``; its columns stay as they are. What the mix takes from rows that are equal in
    these three is dealt out evenly among them.
    """
    times = F.when(F.col("size") > 0, F.floor(F.col("taken") / F.col("size") + 0.5)).otherwise(0)
    takes = stored(mix.groupBy("row_key").agg(F.sum(times).alias("times"), F.count("*").alias("rows")).where("times > 0"), "source_mix_takes")
    keyed = docs.select(F.struct("*").alias("doc"), _row_key(docs["doc_id"], F.xxhash64(F.coalesce(docs["text"], F.lit(""))), docs["source"]).alias("row_key"))
    # Only rows that have an equal one are numbered, so that no other text moves for it.
    number = F.row_number().over(Window.partitionBy("row_key").orderBy("row_key"))
    single = keyed.join(takes.where("rows = 1"), "row_key").select("doc", F.col("times").alias("own"))
    equal = keyed.join(takes.where("rows > 1"), "row_key").select("doc", F.floor((F.col("times") + F.col("rows") - number) / F.col("rows")).alias("own"))
    return single.unionByName(equal.where("own > 0")).select("doc", F.explode(F.sequence(F.lit(1), "own"))).select("doc.*")
