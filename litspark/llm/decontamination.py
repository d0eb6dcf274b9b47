"""Find documents that contain benchmark items, also with other numbers, names or units.

Texts become templates: words with a digit, units and capitalised words are replaced by typed
placeholders. Windows of template words are hashed and joined with those of the benchmark. An
item counts as found where enough of its windows line up in a document, unless the document asks
something else: a name or unit of the item stands for two other ones there, and most slots differ.
Numbers may change each on its own, as equal ones can have different roles.

Items without a usable window, because they are short or made up mostly of placeholders, are found
word for word: their first words are joined as a window of plain words, and then all of them compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from litspark.llm.scratch import stored

WINDOW = 8
#: Words of a benchmark window that must not be placeholders.
LITERALS = 5
#: Words from which an item is told from an ordinary phrase.
SHORTEST = 4
#: Part of an item's windows that must line up.
SHARE = 0.2
#: Units that are no common words of a language.
UNITS = ("%", "$", "€", "£", "mm", "cm", "km", "kg", "mg", "ml", "kmh", "mph", "km²", "ft", "lb", "lbs", "oz", "hz", "khz", "mhz", "ghz",
         "kw", "kwh", "mb", "gb", "tb", "usd", "eur", "gbp", "dollars", "euros", "cents", "meters", "metres", "kilometers",
         "kilometres", "miles", "inches", "feet", "grams", "kilograms", "pounds", "liters", "litres", "gallons",
         "seconds", "minutes", "hours", "days", "weeks", "months", "years", "degrees", "percent")


def _plain(text: Column) -> Column:
    """White-space separated words without punctuation."""
    return F.trim(F.regexp_replace(F.regexp_replace(text, r"[^\p{L}\p{M}\p{Nd}\s%$€£²]+", ""), r"\s+", " "))


def _template(plain: Column) -> Column:
    numbers = F.regexp_replace(plain, r"(?<!\S)[^\s\p{Nd}]*+\p{Nd}\S*+", "<number>")
    units = F.regexp_replace(numbers, rf"(?i)(?<!\S)(?:{'|'.join(u.replace('$', chr(92) + '$') for u in UNITS)})(?!\S)", "<unit>")
    return F.regexp_replace(units, r"(?<!\S)\p{Lu}\S*+", "<name>")


def _windows(template: Column, window: int) -> Column:
    """Hashes of all windows of template words; a shorter text has none."""
    words = F.transform(F.split(template, " "), lambda w: F.xxhash64(w))
    # The array of one element binds the words, which are then split and hashed only once.
    return F.get(F.transform(F.array(words), lambda own: F.when(F.size(own) >= window, F.transform(
        F.sequence(F.lit(0), F.size(own) - window), lambda i: F.xxhash64(F.slice(own, i + 1, F.lit(window)))))), F.lit(0))


def _copied(texts: DataFrame, items: DataFrame, size: int) -> DataFrame:
    """The pairs of texts and items of which all plain words stand in the text in a row.

    The first ``size`` words of an item have to match a window before texts are compared. An item
    of fewer than ``SHORTEST`` words has to be the whole text.
    """
    if size < SHORTEST:
        texts = texts.where(F.size(F.split("plain", " ")) == size)
    heads = stored(items.select("item_id", F.get(_windows(F.col("plain"), size), F.lit(0)).alias("head")))
    pairs = (texts.select("doc_id", F.explode(F.array_distinct(_windows(F.col("plain"), size))).alias("head"))
             .join(heads, "head").select("doc_id", "item_id").distinct())
    text, asked = (F.concat(F.lit(" "), c, F.lit(" ")) for c in ("plain", "asked"))
    return (stored(pairs).join(items.select("item_id", F.col("plain").alias("asked")), "item_id").join(texts, "doc_id")
            .where(F.contains(text, asked)).select("doc_id", "item_id", F.lit(1).cast("long").alias("n_windows")).distinct())


def contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, literals: int = LITERALS, share: float = SHARE) -> DataFrame:
    """The pairs of documents and benchmark items found in them: doc_id, item_id, n_windows.

    n_windows counts the item's windows that line up. Windows with fewer than ``literals``
    ordinary words don't count; an item without another window is found by its exact words, as one
    window. Rows with a null id or text are left out, and so are items without words.
    """
    items = (benchmark.where("item_id is not null and text is not null").select("item_id", _plain(F.col("text")).alias("plain")).distinct()
             .select("item_id", "plain", _template(F.col("plain")).alias("template")))
    parts = items.select("item_id", F.split("template", " ").alias("words"), F.posexplode(_windows(F.col("template"), window)).alias("item_at", "window"))
    slots = F.size(F.filter(F.slice("words", F.col("item_at") + 1, F.lit(window)), lambda w: w.startswith("<")))
    parts = stored(parts.where(slots <= window - literals).select("item_id", "item_at", "window"))
    sizes = parts.groupBy("item_id").agg(F.countDistinct("item_at").alias("n_item"))

    texts = docs.where("doc_id is not null and text is not null").select("doc_id", _plain(F.col("text")).alias("plain"))
    found = texts.select("doc_id", F.posexplode(_windows(_template(F.col("plain")), window)).alias("doc_at", "window")).join(parts, "window")
    found = stored(found.select("doc_id", "item_id", "item_at", (F.col("doc_at") - F.col("item_at")).alias("shift")))
    runs = (found.groupBy("doc_id", "item_id", "shift").agg(F.countDistinct("item_at").alias("n_windows"), F.collect_set("item_at").alias("at"))
            .join(sizes, "item_id").where(F.col("n_windows") >= share * F.col("n_item")).drop("n_item"))
    runs = stored(runs)

    # The words of both sides at each slot that the matching windows cover.
    sides = (runs.join(texts.withColumnRenamed("plain", "doc_text"), "doc_id").join(items, "item_id")
             .withColumn("place", F.explode(F.array_distinct(F.flatten(F.transform("at", lambda a: F.sequence(a, a + window - 1)))))))
    def word(text: Column, at: Column) -> Column:
        return F.get(F.split(text, " "), at)

    slots = (sides.select("doc_id", "item_id", "shift", "n_windows", word(F.col("template"), F.col("place")).alias("kind"),
                          word(F.col("plain"), F.col("place")).alias("asked"), word(F.col("doc_text"), F.col("place") + F.col("shift")).alias("given"))
             .withColumn("asked", F.when(F.col("kind").startswith("<"), F.col("asked"))))
    renamed = F.when((F.col("kind") != "<number>") & (F.col("asked") != F.col("given")), F.col("asked"))
    consistent = (slots.withColumn("renamed", renamed).groupBy("doc_id", "item_id", "shift", "n_windows")
                  .agg(F.countDistinct("renamed").alias("values"), F.countDistinct("renamed", "given").alias("pairs"),
                       F.count("asked").alias("n_slots"), F.count_if(F.col("asked") == F.col("given")).alias("n_same"))
                  .where("values = pairs or 2 * n_same >= n_slots"))
    found = consistent.groupBy("doc_id", "item_id").agg(F.max("n_windows").alias("n_windows"))

    size = F.least(F.size(F.split("plain", " ")), F.lit(window)).alias("size")
    exact = stored(items.where("plain <> ''").join(parts, "item_id", "left_anti").select("item_id", "plain", size))
    for row in exact.select("size").distinct().collect():  # ``window`` sizes at most
        found = found.union(_copied(texts, exact.where(F.col("size") == row.size), row.size))
    return found
