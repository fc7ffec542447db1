"""Finding personal data, and the terms that give it away.

Patterns find e-mail addresses, IP addresses, card numbers and telephone numbers.
Removing them is not enough when a word in the same text, such as a rare name, points
to the same person.  How much a term tells about an entity is estimated from the
corpus: pointwise mutual information over documents, as a share of the information
that the entity itself carries.  Terms that reveal more than a set share are
generalised to a tag wherever they stand in a document that holds the entity; those
that all but name it are removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plexus.llm.documents import id_key, read_documents, stored, text_key

#: In each pattern a match starts where a run of its characters starts or where the last match
#: ended, and runs are possessive, so that the time stays linear in the length of the text.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
KINDS = [*PATTERNS, "term"]
TERM = r"(?<![\p{L}\p{N}])\p{L}[\p{L}\p{N}]{3,}+"

#: A term within this many characters of an entity stands beside it.
REACH = 64
#: A term must stand beside an entity in this many different passages, or anywhere in as many different texts with it.
MIN_PASSAGES = 3
#: Texts count as different by this many least hashes of their three-word runs, which near copies mostly share.
LEAST_HASHES = 3
GENERALISE_FROM = 0.9
REMOVE_FROM = 0.97

#: Matches that are laid end to end at a time.
RUN = 256

_SPAN = "struct<start:int,kind:int,end:int,value:string>"


def matches(text: Column, kind: int, pattern: str | Column) -> Column:
    """All matches in order, as spans in code points with the end exclusive.

    The text between the matches and the matches themselves are laid end to end,
    which gives their places.  That is done in runs of ``RUN`` matches, because every
    step copies the list that it adds to.
    """
    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, pattern, F.lit(0)).alias("value"))
    empty = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPAN}>").alias("spans"))

    def lay(done: Column, part: Column) -> Column:
        start = done["at"] + F.char_length(part["gap"])
        end = start + F.char_length(part["value"])
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"),
                        part["value"].alias("value")).cast(_SPAN)
        return F.when(part["value"].isNull(), done).otherwise(
            F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans")))

    def lay_run(done: Column, run: Column) -> Column:
        laid = F.aggregate(run, F.struct(done["at"].alias("at"), empty["spans"].alias("spans")), lay)
        return F.struct(laid["at"].alias("at"), F.concat(done["runs"], F.array(laid["spans"])).alias("runs"))

    def in_runs(all_parts: Column) -> Column:
        last = F.floor((F.size(all_parts) - 1) / RUN)
        return F.transform(F.sequence(F.lit(0).cast("long"), last), lambda i: F.slice(all_parts, (i * RUN + 1).cast("int"), F.lit(RUN)))

    # One-element arrays hold the matches and then the runs, so that neither is found again in each step.
    runs = F.transform(F.array(parts), in_runs)
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<array<{_SPAN}>>").alias("runs"))
    return F.get(F.transform(runs, lambda r: F.flatten(F.aggregate(r, start, lay_run)["runs"])), F.lit(0))


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: part.cast("double") <= 255)
    if kind == "card":
        return F.char_length(digits).between(14, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.char_length(digits).between(10, 15)
    return F.lit(True)


def base_spans(text: Column) -> Column:
    """The valid matches of all patterns, by start and then in the order of the patterns."""
    def found(i: int, kind: str) -> Column:
        return F.filter(matches(text, i, PATTERNS[kind]), lambda s: _valid(kind, s["value"]))

    return F.sort_array(F.concat(*[found(i, kind) for i, kind in enumerate(PATTERNS)]))


def _terms_beside(found: DataFrame) -> DataFrame:
    """Each whole term within ``REACH`` of an entity, with its span and a hash of the passage.

    Passages are cut out before they become rows, so that a text with many entities is not copied for each.
    """
    length = F.char_length("text")

    def sides(s: Column, i: Column) -> Column:
        # At most REACH entities start within REACH characters on either side.
        around = F.transform(F.slice("spans", F.greatest(F.lit(1), i + 1 - REACH), F.lit(2 * REACH + 1)),
                             lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end")))
        places = ((F.greatest(F.lit(0), s["start"] - REACH), s["start"]), (s["end"], F.least(length, s["end"] + REACH)))
        return F.array(*[F.struct(
            F.xxhash64(s["value"]).alias("entity"), s["start"].alias("start"), s["end"].alias("end"), low.alias("low"), high.alias("high"),
            F.substring("text", low + 1, high - low).alias("passage"), around.alias("around")) for low, high in places])

    side = found.select("_doc", "text_key", length.alias("length"), F.explode(F.flatten(F.transform("spans", sides))).alias("side"))
    term = side.withColumn("term", F.explode(matches(F.col("side.passage"), len(PATTERNS), TERM)))
    start, end = F.col("side.low") + F.col("term.start"), F.col("side.low") + F.col("term.end")
    whole = (((F.col("term.start") > 0) | (start == 0) | (start == F.col("side.end")))
             & ((end < F.col("side.high")) | (end == F.col("length")) | (end == F.col("side.start"))))
    inside_entity = F.exists("side.around", lambda s: (s["start"] < end) & (start < s["end"]))
    return term.where(whole & ~inside_entity).select(
        "_doc", "text_key", F.col("side.entity").alias("entity"), F.lower("term.value").alias("term"),
        F.xxhash64("side.passage").alias("passage"), start.alias("start"), end.alias("end"))


def _words(text: Column) -> Column:
    """The distinct words of a text in lower case; a dotted capital I counts as a plain one."""
    return F.array_distinct(F.split(F.lower(F.replace(text, F.lit("\u0130"), F.lit("I"))), r"[^\p{L}\p{N}]+"))


def _different(texts: int = LEAST_HASHES) -> Column:
    """How many texts that are no near copies of each other a group has, at least one."""
    return F.least(*[F.count_distinct(f"h{i}") for i in range(texts)])


def _entities(held: DataFrame) -> DataFrame:
    """``(_doc, text_key, entity)`` with the least hashes of the text, once for each entity in a document."""
    words = held.withColumn("_words", F.split("text", r"\s+"))
    runs = F.transform(F.sequence(F.lit(0), F.greatest(F.lit(0), F.size("_words") - 3)), lambda i: F.xxhash64(
        F.get("_words", i), F.get("_words", i + 1), F.get("_words", i + 2)))
    least = {f"h{k}": F.array_min(F.transform("_runs", lambda h, k=k: F.xxhash64(h, F.lit(k)))) for k in range(LEAST_HASHES)}
    values = F.array_distinct(F.transform("spans", lambda s: F.xxhash64(s["value"])))
    return (words.withColumn("_runs", runs).withColumns(least)
            .select("_doc", "text_key", *least, F.explode(values).alias("entity")))


def _term_counts(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """``(term, n_term)``: how many texts hold each term of ``wanted``.

    Counted before the join, a word leaves each task once and not with every text.  Spark may
    move a semi join below the count, so this is an inner join with one row per term.
    """
    counts = texts.select(F.explode(_words(F.col("text"))).alias("term")).groupBy("term").agg(F.count("*").alias("n_term"))
    return counts.join(wanted.select("term").distinct(), "term")


def revealing_terms(texts: DataFrame, held: DataFrame) -> DataFrame:
    """``(_doc, text_key, term, share)``: the terms of each document that give away an entity in it.

    ``share`` is how much of the entity's information the term gives.  Counts are of
    documents, over the whole corpus.  Copies of one text prove nothing: a pair must
    occur in ``MIN_PASSAGES`` different passages or texts.
    """
    entities = stored(_entities(held), "entities")
    near = stored(_terms_beside(held).groupBy("entity", "term").agg(F.count_distinct("passage").alias("n"))
                  .where(F.col("n") >= MIN_PASSAGES).select("entity", "term", F.lit(True).alias("near")), "terms-beside")
    # Only these entities can have a pair with enough evidence.
    counted = entities.groupBy("entity").agg(F.count("*").alias("n_entity"), _different().alias("n"))
    known = stored(counted.join(near.select("entity").distinct().withColumn("near", F.lit(True)), "entity", "left")
                   .where((F.col("n") >= MIN_PASSAGES) | F.col("near")).select("entity", "n_entity"), "known-entities")
    holders = stored(entities.join(known.select("entity"), "entity"), "entity-documents")
    is_term = F.col("term").rlike(r"^\p{L}[\p{L}\p{N}]{3,}$")
    own_terms = (held.join(holders.select("_doc", "text_key").distinct(), ["_doc", "text_key"], "left_semi")
                 .select("_doc", "text_key", F.explode(_words(F.col("text"))).alias("term")).where(is_term))
    together = stored(own_terms.join(holders, ["_doc", "text_key"]), "entity-terms")
    pairs = stored(together.groupBy("entity", "term").agg(F.count("*").alias("n_pair"))
                   .join(near, ["entity", "term"], "left")
                   .where((F.col("n_pair") >= MIN_PASSAGES) | F.col("near")), "term-pairs")
    terms = _term_counts(texts, pairs)
    n = F.lit(float(max(2, texts.count())))
    told = F.log(F.col("n_pair") * n / (F.col("n_term") * F.col("n_entity")))
    own = F.log((n + 1) / F.col("n_entity"))
    likely = stored(pairs.join(terms, "term").join(known, "entity").withColumn("share", told / own)
                    .where(F.col("share") >= GENERALISE_FROM).select("entity", "term", "near", "share"), "likely-terms")
    found = stored(together.join(likely, ["entity", "term"]), "likely-places")
    proven = (found.groupBy("entity", "term").agg(_different().alias("n"), F.max("near").alias("near"))
              .where((F.col("n") >= MIN_PASSAGES) | F.col("near")).select("entity", "term"))
    return found.join(proven, ["entity", "term"]).groupBy("_doc", "text_key", "term").agg(F.max("share").alias("share"))


def _marked(held: DataFrame, revealing: DataFrame) -> DataFrame:
    """``(_doc, text_key, risky)``: every place of the revealing terms of each document, outside its entities."""
    terms = revealing.groupBy("_doc", "text_key").agg(F.collect_list(F.struct("term", "share")).alias("_terms"))
    pattern = F.concat(F.lit(r"(?iu)(?<![\p{L}\p{N}])(?:"), F.array_join("_terms.term", "|"), F.lit(r")(?![\p{L}\p{N}])"))
    shares = F.map_from_entries("_terms")
    outside = F.filter("_places", lambda p: ~F.exists("spans", lambda s: (s["start"] < p["end"]) & (p["start"] < s["end"])))

    def with_share(p: Column) -> Column:
        term = F.lower(F.replace(p["value"], F.lit("\u0130"), F.lit("I")))
        return F.struct(p["start"].alias("start"), p["kind"].alias("kind"), p["end"].alias("end"),
                        F.coalesce(F.element_at(shares, term), F.lit(GENERALISE_FROM)).cast("string").alias("value"))

    return (held.join(terms, ["_doc", "text_key"]).withColumn("_places", matches(F.col("text"), len(PATTERNS), pattern))
            .select("_doc", "text_key", F.transform(outside, with_share).cast(f"array<{_SPAN}>").alias("risky")))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``(_doc, text_key, doc_id, spans, risky)`` for every document; null texts are empty.

    ``spans`` holds the matches of the patterns and ``risky`` the terms that give
    them away, with the share of information they reveal as ``value``.
    """
    texts = docs.select(F.col("doc_id").cast("long"), id_key().alias("_doc"), text_key().alias("text_key"),
                        F.coalesce("text", F.lit("")).alias("text"))
    found = stored(texts.withColumn("spans", base_spans(F.col("text")))
                   .withColumn("text", F.when(F.size("spans") > 0, F.col("text"))), "personal-data")
    held = found.where(F.size("spans") > 0).dropDuplicates(["_doc", "text_key"])
    risky = _marked(held, revealing_terms(texts, held))
    return (found.drop("text").join(risky, ["_doc", "text_key"], "left")
            .withColumn("risky", F.coalesce("risky", F.array().cast(f"array<{_SPAN}>"))))


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by tags such as ``[EMAIL]``.

    Revealing terms become ``[TERM]`` or go altogether, by the share they reveal.
    Where spans overlap, the first one counts.  All rows and columns stay, a null
    text stays null, and repeated rows are treated alike.
    """
    spans = find_personal_data(docs).select("_doc", "text_key", F.sort_array(F.concat("spans", "risky")).alias("_spans"))
    tags = F.array(*[F.lit(f"[{kind.upper()}]") for kind in KINDS])
    text = F.col("text")

    def replace(done: Column, s: Column) -> Column:
        remove = (s["kind"] == len(PATTERNS)) & (s["value"].try_cast("double") >= REMOVE_FROM)
        between = F.substring(text, done["at"] + 1, s["start"] - done["at"])
        tag = F.when(remove, "").otherwise(F.get(tags, s["kind"]))
        return F.when(s["start"] < done["at"], done).otherwise(
            F.struct(s["end"].alias("at"), F.concat(done["out"], between, tag).alias("out")))

    folded = F.aggregate("_spans", F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), replace,
                         lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.char_length(text))))
    keyed = docs.select("text", id_key().alias("_doc"), text_key().alias("text_key"), F.struct(*docs.columns).alias("_row"))
    return (keyed.join(spans.dropDuplicates(["_doc", "text_key"]), ["_doc", "text_key"], "left")
            .select(F.col("_row").withField("text", F.when(F.size("_spans") > 0, folded).otherwise(text)).alias("_row"))
            .select("_row.*"))


def _written(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where personal data and revealing terms stand in every document, with counts by kind."""
    found = find_personal_data(read_documents(spark, data_dir))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [F.size(kinds).cast("long") - F.size(F.array_remove(kinds, i)) for i in range(len(PATTERNS))]
    counts = [n.cast("long").alias(f"n_{kind}") for n, kind in zip(counts, PATTERNS)]
    return found.select("doc_id", *counts, F.sha2(_written(F.col("spans")), 256).alias("base_sha256"),
                        _written(F.sort_array(F.concat("spans", "risky"))).alias("spans"))
