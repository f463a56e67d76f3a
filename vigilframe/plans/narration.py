"""Narration that can be resumed: a text is generated once for its prompt and model.

Prompts without a stored text are narrated in parts, and each part is stored when it is done. After a
stop, or in a later run, the generator is called only for prompts that have no text yet. A failure
is stored with its error and tried again by the next run.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilframe.config import DEFAULT_SPEC, ReportSpec
from vigilframe.plans.analyze import store
from vigilframe.sources import levels

#: Prompts that are narrated before their texts are stored.
PROMPTS_A_PART = 10_000


def _newest(texts: DataFrame) -> DataFrame:
    """The text generated last for each report section."""
    keys = ["report_id", "section"]
    rest = [c for c in texts.columns if c not in keys]
    return texts.groupBy(*keys).agg(F.max_by(F.struct(*rest), "part").alias("_t")).select(*keys, "_t.*")


def narrate_new(prompts: DataFrame, narrate: Callable[[DataFrame], DataFrame], model: str, out_dir: str, texts_root: str,
                prompts_a_part: int = PROMPTS_A_PART, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """The text, or the error, of each of ``prompts``: (report_id, section, text, model, error).

    ``narrate`` takes prompts and returns such rows; ``model`` names what it uses. Texts last under
    ``texts_root``, one for each report section; ``out_dir`` belongs to this run.
    """
    spark, keys = prompts.sparkSession, [spec.report_col, "section"]
    asked = store(prompts.withColumn("prompt_sha256", F.sha2(F.to_json(F.struct(F.lit(model).alias("model"), "system", "user")), 256)), f"{out_dir}/prompts")
    done = levels.last(spark, texts_root, _newest)
    todo = asked
    if done:
        told = _newest(levels.read(spark, texts_root, done)).where("error IS NULL")
        todo = asked.join(told.select(*keys, "prompt_sha256"), [*keys, "prompt_sha256"], "left_anti")
    todo = store(todo, f"{out_dir}/new_prompts")
    parts = -(-todo.count() // prompts_a_part)
    for part in range(parts):
        mine = todo.where(F.pmod(F.xxhash64(*keys), F.lit(parts)) == part)
        done += 1
        levels.append(narrate(mine).join(mine.select(*keys, "prompt_sha256"), keys).withColumn("part", F.lit(done).cast("long")), texts_root, done, _newest)
    if not done:
        return narrate(asked.where("false"))
    return asked.select(*keys, "prompt_sha256").join(_newest(levels.read(spark, texts_root, done)), [*keys, "prompt_sha256"]).select(
        *keys, "text", "model", "error")
