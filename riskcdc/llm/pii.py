"""Personal data in texts: identifiers by pattern, and terms that give them away.

Identifiers (mail addresses, IP addresses, card and phone numbers) are found by pattern. A word
of the same text may reveal one as well. How much follows from the whole corpus: the
pointwise mutual information of word and identifier, as a share of the identifier's own
information. At 1 the word occurs only with that identifier and says all about it. Words above
a lower threshold are generalised, those above a higher one removed, wherever they stand in the
texts that hold the identifier. All steps are DataFrame operations.

The patterns are written so that they never try again inside what they have passed
(possessive quantifiers) and never start within a run that has failed, which keeps very long
texts linear. Their matches are those of the plain patterns named beside them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskcdc.llm.tables import beside_small, stored

_LOCAL = r"A-Za-z0-9._%+-"
PATTERNS = {
    # [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
    "email": rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    # [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    # [0-9]([\x20-]?[0-9])+
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    # \+[0-9][\x20().0-9-]+[0-9]
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
WORD = r"\p{L}[\p{L}\p{N}_]++"
#: Share of an identifier's information from which a word is generalised, and removed.
GENERALISE, REMOVE = 0.6, 0.9
#: Documents in which word and identifier must meet; one meeting is no estimate.
MEETINGS = 2


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    number = lambda part: F.regexp_replace(part, "^0+", "")
    return F.forall(F.split(value, r"\."), lambda p: (F.length(number(p)) <= 3) & (F.lpad(number(p), 3, "0") <= "255"))


VALID: dict[str, Callable[[Column], Column]] = {
    "email": lambda v: F.lit(True),
    "ip": _is_ip,
    "card": lambda v: F.length(_digits(v)).between(16, 19) & F.call_function("luhn_check", _digits(v)),
    "phone": lambda v: F.length(_digits(v)).between(8, 15),
}


def matches(text: Column, pattern: str, found: Column) -> Column:
    """Places of all matches: an array of ``start``, ``end`` (code points, exclusive) and ``value``.

    ``found`` holds the matches themselves; splitting the text at the pattern gives what lies
    between them, and the lengths of both add up to the places.
    """
    steps = F.zip_with(F.slice(F.split(text, pattern, -1), 1, F.size(found)), found, lambda gap, value: F.struct(F.char_length(gap).alias("gap"), value.alias("value")))
    none = F.expr("named_struct('end', 0, 'spans', cast(array() as array<struct<start:int,end:int,value:string>>))")

    def add(state: Column, step: Column) -> Column:
        start = state["end"] + step["gap"]
        end = start + F.char_length(step["value"])
        span = F.struct(start.alias("start"), end.alias("end"), step["value"].alias("value"))
        return F.struct(end.alias("end"), F.array_append(state["spans"], span).alias("spans"))

    empty = F.expr("cast(array() as array<struct<start:int,end:int,value:string>>)")
    return F.when(F.size(found) > 0, F.aggregate(steps, none, add, lambda state: state["spans"])).otherwise(empty)


def identifiers(docs: DataFrame, text: str) -> DataFrame:
    """``docs`` with a column per kind of identifier: its valid matches, leftmost first, without overlap."""
    for kind, pattern in PATTERNS.items():
        docs = docs.withColumn(f"found_{kind}", F.regexp_extract_all(text, F.lit(pattern), F.lit(0)))
    for kind, pattern in PATTERNS.items():
        places = matches(F.col(text), pattern, F.col(f"found_{kind}"))
        docs = docs.withColumn(kind, F.filter(places, lambda s: VALID[kind](s["value"])))
    return docs.drop(*[f"found_{kind}" for kind in PATTERNS])


def _words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD), F.lit(0))


def disclosing_terms(held: DataFrame, texts: DataFrame, meetings: int = MEETINGS) -> DataFrame:
    """How much of an identifier each word of its documents reveals: ``entity``, ``term``, ``share``.

    ``held``: ``entities`` (each once) and ``text`` of the documents with identifiers; ``texts``: ``text``
    of all documents. Words inside mail addresses are no words of the document. Pairs are counted
    within each task before they are shuffled, and only for identifiers of enough documents.
    """
    total = texts.count()
    entities = held.select(F.explode("entities").alias("e")).groupBy("e").agg(F.count("*").alias("n_entity"))
    entities = stored(entities.where(F.col("n_entity") >= meetings))
    met = beside_small(held.select(F.explode("entities").alias("entity"), "text"), entities.select("e"), [("entity", "e")], "left_semi")
    outside = F.regexp_replace(F.col("text"), F.lit(PATTERNS["email"]), F.lit(" "))
    pairs = met.select("entity", F.explode(F.array_distinct(_words(F.lower(outside)))).alias("term"))
    pairs = pairs.groupBy("entity", "term").agg(F.count("*").alias("both")).where(F.col("both") >= meetings)
    words = texts.select(F.explode(F.array_distinct(_words(F.lower("text")))).alias("t"))
    terms = words.groupBy("t").agg(F.count("*").alias("n_term"))
    information = F.log2(total / F.col("n_entity"))
    mutual = F.log2(F.col("both") * total / (F.col("n_entity") * F.col("n_term")))
    return (
        pairs.join(entities, F.col("entity") == F.col("e")).join(terms, F.col("term") == F.col("t"))
        .select("entity", "term", F.when(information > 0, mutual / information).otherwise(0.0).alias("share"))
    )


def _places(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """Every place of the given words: ``row``, ``start``, ``end``, ``kind``.

    ``texts``: ``row``, ``text``, ``email``; ``terms``: ``of``, ``term``, ``kind``. The lengths of all words and of
    what lies between them add up to the places. Words inside mail addresses are left out.
    """
    parts = F.arrays_zip(F.split("text", WORD, -1).alias("gap"), _words(F.col("text")).alias("word"))
    words = texts.select("row", F.posexplode(parts).alias("at", "p")).where("p.word is not null")
    words = words.select("row", "at", F.lower("p.word").alias("word"), F.char_length("p.word").alias("n"), F.char_length("p.gap").alias("gap"))
    so_far = Window.partitionBy("row").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    words = words.withColumn("end", F.sum(F.col("gap") + F.col("n")).over(so_far).cast("int"))
    found = words.join(terms, (F.col("row") == F.col("of")) & (F.col("word") == F.col("term")))
    found = found.select("row", (F.col("end") - F.col("n")).alias("start"), "end", "kind")
    emails = texts.where(F.size("email") > 0).select(F.col("row").alias("r"), "email")
    inside = F.exists("email", lambda s: (s["start"] < F.col("end")) & (s["end"] > F.col("start")))
    return found.join(emails, F.col("row") == F.col("r"), "left").where(~F.coalesce(inside, F.lit(False))).drop("r", "email")


def personal_data(docs: DataFrame, text_col="text", id_col="doc_id", with_text: bool = False) -> DataFrame:
    """Identifiers and disclosing words of whole texts, one row per input row.

    Returns ``id``, a column per kind of identifier and ``terms``, all arrays of places; those of
    ``terms`` have the kind ``general`` or ``remove``. A NULL text is empty. Repeated rows are rows of
    their own, other columns are ignored, and an empty table gives an empty result. With
    ``with_text`` the texts (``text``) are stored along and returned.
    """
    rows = docs.select(docs[id_col].alias("id"), F.coalesce(docs[text_col], F.lit("")).alias("text"))
    found = identifiers(rows, "text")
    entities = F.array_distinct(F.concat(*[F.transform(k, lambda s: F.concat(F.lit(f"{k}:"), F.lower(s["value"]))) for k in PATTERNS]))
    found = found.withColumn("entities", entities).withColumn("held", F.when(F.size("entities") > 0, F.col("text")))
    found = stored(found.select(F.monotonically_increasing_id().alias("row"), "id", *PATTERNS, "entities", "held", *["text"] * with_text))

    held = found.where("held is not null").select("row", "entities", F.col("held").alias("text"), "email")
    share = stored(disclosing_terms(held, rows.select("text")).where(F.col("share") >= GENERALISE))
    kind = F.when(F.max("share") >= REMOVE, "remove").otherwise("general")
    holders = held.select(F.col("row").alias("of"), F.explode("entities").alias("e"))
    disclosed = stored(beside_small(holders, share, [("e", "entity")]).groupBy("of", "term").agg(kind.alias("kind")))
    texts = beside_small(held, disclosed.select("of").distinct(), [("row", "of")], "left_semi")
    terms = _places(texts, disclosed).groupBy(F.col("row").alias("of")).agg(F.sort_array(F.collect_list(F.struct("kind", "start", "end"))).alias("terms"))
    none = F.expr("cast(array() as array<struct<kind:string,start:int,end:int>>)")
    return found.join(terms, F.col("row") == F.col("of"), "left").select("id", *PATTERNS, F.coalesce("terms", none).alias("terms"), *["text"] * with_text)


def sanitised_texts(docs: DataFrame, text_col="text", id_col="doc_id") -> DataFrame:
    """``id`` and ``text`` of every row, with personal data replaced.

    Identifiers become their kind in brackets, generalised words ``[term]``, and removed words
    nothing. Where places overlap, the one that starts first counts.
    """
    found = personal_data(docs, text_col, id_col, with_text=True)
    labelled = [F.transform(k, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.lit(f"[{k}]").alias("label"))) for k in PATTERNS]
    terms = F.transform("terms", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.when(s["kind"] == "general", "[term]").otherwise("").alias("label")))
    places = F.array_sort(F.concat(*labelled, terms))

    def put(state: Column, s: Column) -> Column:
        kept = F.substring(F.col("text"), state["end"] + 1, s["start"] - state["end"])
        changed = F.struct(s["end"].alias("end"), F.concat(state["out"], kept, s["label"]).alias("out"))
        return F.when(s["start"] >= state["end"], changed).otherwise(state)

    start = F.struct(F.lit(0).alias("end"), F.lit("").alias("out"))
    rest = lambda state: F.concat(state["out"], F.substring(F.col("text"), state["end"] + 1, F.char_length("text")))
    return found.select("id", F.aggregate(places, start, put, rest).alias("text"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = personal_data(spark.read.parquet(f"{folder}/documents.parquet"))
    name = lambda kind, s: F.concat_ws(":", kind, s["start"].cast("string"), s["end"].cast("string"))
    base = F.concat(*[F.transform(k, lambda s: name(F.lit(k), s)) for k in PATTERNS])
    terms = F.transform("terms", lambda s: name(s["kind"], s))
    return found.select(
        F.col("id").alias("doc_id"), *[F.size(k).cast("long").alias(f"n_{k}") for k in PATTERNS],
        F.sha2(F.array_join(base, ",").cast("binary"), 256).alias("base_sha256"), F.array_join(F.concat(base, terms), ",").alias("spans"),
    )
