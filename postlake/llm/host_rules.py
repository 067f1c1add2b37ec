"""Drop texts that break quality rules, and those of hosts where most texts do."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.llm.words import SPACE, word_array
from postlake.session import checkpoint_root

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def measure(docs: DataFrame, text: str = "text", window: int = 3) -> DataFrame:
    """``docs`` with the counts that the rules judge, each a long over the whole text.

    ``n_repeat_words`` counts the words that lie in a window of ``window`` words
    found twice or more in the text.  Windows are sorted by hash, so that equal
    ones stand side by side, and the words they cover are counted once.  The
    steps are separate projections: each array is built once per text.
    """
    text_col = F.coalesce(F.col(text), F.lit(""))
    items = ", ".join(f"get(_words, i + {k})" for k in range(window))
    lines = docs.withColumns({
        "_words": word_array(text_col),
        "_lines": F.filter(F.split(text_col, "\n"), lambda x: F.length(F.btrim(x, F.lit(SPACE))) > 0),
        "n_symbols": (F.size(F.split(text_col, r"[#*$%&|<>]")) - 1).cast("long"),
    })
    windows = lines.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_windows": F.expr(f"""sort_array(if(size(_words) < {window}, array(),
            transform(sequence(0, size(_words) - {window}), i -> struct(xxhash64({items}) as h, i as i))))"""),
    })
    repeated = windows.withColumn("_repeated", F.expr(
        "filter(_windows, (x, k) -> x.h <=> get(_windows, k - 1).h or x.h <=> get(_windows, k + 1).h)"))
    return repeated.withColumn("n_repeat_words", F.expr(
        f"size(array_distinct(flatten(transform(_repeated, x -> sequence(x.i, x.i + {window - 1})))))").cast("long")
    ).drop("_words", "_lines", "_windows", "_repeated")


def prior(hosts: DataFrame) -> tuple[float, float]:
    """Beta prior of the hosts' failure rates by the method of moments.

    The spread that chance alone gives rates of small hosts is taken off first.
    """
    n, failed = F.sum("docs"), F.sum("failed")
    total, bad, squares, k = hosts.agg(n, failed, F.sum(F.col("failed") ** 2 / F.col("docs")), F.count(F.lit(1))).first()
    if not total:
        return 1.0, 1.0
    mean = (bad + 0.5) / (total + 1.0)
    chance = mean * (1 - mean)
    spread = max((squares - total * (bad / total) ** 2 - (k - 1) * chance) / total, 1e-4 * chance)
    strength = max(chance / spread - 1, 1.0)
    return mean * strength, (1 - mean) * strength


def host_verdicts(docs: DataFrame, id_col: str = "doc_id", text: str = "text", host: str = "source",
                  min_words: int = 50, max_repeat_share: float = 0.5, max_symbols_per_word: float = 0.5,
                  max_host_rate: float = 0.5) -> DataFrame:
    """Judge every text by its own counts and by its host's record.

    ``base_failed``: fewer than ``min_words`` words, or more than
    ``max_repeat_share`` of them in repeated windows.  ``failed`` adds texts with
    more than ``max_symbols_per_word`` markup symbols a word.  Failures are
    counted by host, their rate is drawn towards the rate of all hosts by a beta
    prior fitted to them (``host_rate``), and a host above ``max_host_rate`` loses
    all its texts.  ``kept`` is false where ``base_failed`` holds or the host is lost;
    markup alone counts against the host only.

    Returns ``id_col``, ``host``, the counts and those columns, for every row.  A
    null text counts as empty and fails; texts without a host form one host.
    """
    checkpoint_root(docs.sparkSession)
    short = F.col("n_words") < min_words
    repetitive = F.col("n_repeat_words") > max_repeat_share * F.col("n_words")
    marked = F.col("n_symbols") > max_symbols_per_word * F.col("n_words")
    judged = measure(docs.select(F.col(id_col).alias("id"), F.col(host).alias("host"), F.col(text).alias("text"))).select(
        "id", "host", *MEASURES, (short | repetitive).alias("base_failed"), (short | repetitive | marked).alias("failed")
    ).checkpoint()
    hosts = judged.groupBy("host").agg(F.count(F.lit(1)).alias("docs"), F.sum(F.col("failed").cast("int")).alias("failed"))
    a, b = prior(hosts)
    rates = hosts.select(F.col("host").alias("of"), ((F.col("failed") + a) / (F.col("docs") + a + b)).alias("host_rate"))
    return judged.join(rates, judged["host"].eqNullSafe(rates["of"])).select(
        F.col("id").alias(id_col), F.col("host").alias(host), *MEASURES, "base_failed", "failed", "host_rate",
        (~F.col("base_failed") & (F.col("host_rate") <= max_host_rate)).alias("kept"))
