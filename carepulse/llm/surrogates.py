"""Replacing personal data in texts by surrogates of the same kind and format.

Every distinct entity gets one surrogate, drawn from a keyed hash: digits stay digits, a card number keeps
its network and stays as valid as it was, an address stays an address, a name keeps its gender and script.
Equal entities, also in another format, get equal surrogates, and different ones different surrogates:
those that collide with each other or with an entity of the corpus are drawn again.  A name is recognized after a
title; where its words stand alone in the same text they get the same surrogates.  All work is done by Spark's own
functions.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepulse.functions.lineage import checkpoint

_OCTET = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_TITLES = {"m": r"Mr\.?|Herr|Monsieur|Señor|господин", "f": r"Mrs\.?|Ms\.?|Miss|Frau|Madame|Señora|госпожа",
           "either": r"Dr\.?|Doctor|Prof\.?|Professor|доктор|профессор"}
_TITLE = rf"(?:(?:{'|'.join(_TITLES.values())}) )"
#: A word that may be a name: hyphens and apostrophes belong to it, an ending 's doesn't.
_NAME = r"\p{Lu}(?:\p{L}|['-](?!s(?!\p{L}))\p{L})++"
#: What is looked for, by kind; possessive quantifiers keep long words from being read again and again.
PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": rf"(?<![0-9A-Za-z.])(?:{_OCTET}\.){{3}}{_OCTET}(?![0-9A-Za-z]|\.[0-9])",
    "card": r"(?<![0-9A-Za-z+-])(?:[2-6][0-9]{3}(?:[0-9]{12}|(?: [0-9]{4}){3}|(?:-[0-9]{4}){3})|3[47][0-9]{2}(?:[0-9]{11}| [0-9]{6} [0-9]{5}|-[0-9]{6}-[0-9]{5}))(?![0-9A-Za-z])",
    "ssn": r"(?<![0-9A-Za-z-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9A-Za-z-])",
    "phone": r"(?<![0-9A-Za-z+])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9A-Za-z])"
             r"|(?<![0-9A-Za-z+])\+(?=[1-9](?:[ .-]?[0-9]){7})[0-9]{1,3}(?:[ .-]?[0-9]{2,5}){2,4}(?![0-9A-Za-z])"
             r"|(?<![0-9A-Za-z+.,_/=-])[2-9][0-9]{9}(?![0-9A-Za-z_/=-]|[.,][0-9])",
    "name": rf"(?<!\p{{L}}){_TITLE}++{_NAME}(?: {_NAME})?",
}
ENTITY = "|".join(PATTERNS.values())
#: Cheap test that every text with an entity passes.
HINT = rf"[0-9@]|{_TITLE}"


def _pick(seed: Column, place: Column | int, choices: Column | int) -> Column:
    """A number from 0 to choices-1, drawn from the hex digits of ``seed`` at a place."""
    at = F.lit(place) % 31 * 2 + 1
    return (F.conv(F.substring(seed, at, F.lit(3)), 16, 10).cast("int") % choices).cast("int")


def _digits(seed: Column, value: Column) -> Column:
    """As many digits as ``value`` has; the first one is not 0 or 1."""
    drawn = F.transform(F.sequence(F.lit(1), F.length(value)), lambda i: F.when(i == 1, _pick(seed, i, 8) + 2).otherwise(_pick(seed, i, 10)).cast("string"))
    return F.array_join(drawn, "")


def _luhn(digits: Column) -> Column:
    """Checksum of a card number without its last digit: what the last digit must be."""
    total = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda a, i: a + F.when(
        (F.length(digits) - i) % 2 == 0, (d := F.substring(digits, i, F.lit(1)).cast("int")) * 2 - F.when(d > 4, 9).otherwise(0)).otherwise(F.substring(digits, i, F.lit(1)).cast("int")))
    return (10 - total % 10) % 10


def _card(seed: Column, value: Column) -> Column:
    """Keeps the first digit and, by the last one, whether the number passes its checksum."""
    body = F.expr("length(entity) - 1")
    drawn = F.concat(F.substring(value, 1, 1), F.substring(_digits(seed, value), F.lit(2), body - 1))
    off = F.substring(value, -1, 1).cast("int") - _luhn(F.substring(value, F.lit(1), body))
    return F.concat(drawn, ((_luhn(drawn) + off + 10) % 10).cast("string"))


def _octets(seed: Column, value: Column) -> Column:
    """Four numbers with as many digits as before, from 1 to 249."""
    def octet(part: Column, i: Column) -> Column:
        low = F.pow(10, F.length(part) - 1).cast("int")
        return (low + _pick(seed, i, F.least(low * 9, F.lit(150)))).cast("string")
    return F.array_join(F.transform(F.split(value, r"\."), octet), ".")


def _letters(seed: Column, value: Column) -> Column:
    """Letters for letters and digits for digits; other characters stay."""
    def one(char: Column, i: Column) -> Column:
        letter = F.substring(F.lit("abcdefghijklmnopqrstuvwxyz"), _pick(seed, i, 26) + 1, F.lit(1))
        return F.when(char.rlike("[0-9]"), _pick(seed, i, 10).cast("string")).when(char.rlike("[a-z]"), letter).otherwise(char)
    return F.array_join(F.transform(F.split(value, ""), one), "")


def _word(seed: Column, kind: Column, attempt: int) -> Column:
    """A name of three or more syllables: in Cyrillic if the kind says so, with an ending by gender."""
    def syllables(consonants: str, vowels: str, endings: tuple[str, str, str]) -> Column:
        parts = [F.substring(F.lit(letters), _pick(seed, i, len(letters)) + 1, F.lit(1))
                 for i, letters in enumerate([consonants, vowels] * (2 + attempt // 4))]
        last = F.when(kind.endswith("given_f"), endings[0]).when(kind.endswith("given_m"), endings[1]).otherwise(endings[2])
        return F.initcap(F.concat(*parts, last))
    return F.when(kind.startswith("cyrillic"), syllables("бвгдзклмнрст", "аеиоу", ("на", "ад", "лов"))).otherwise(
        syllables("bdfglmnprstvz", "aeiou", ("na", "ric", "ler")))


def _draw(key: str, attempt: int) -> Column:
    """The surrogate of ``kind`` and ``entity``."""
    kind, value = F.col("kind"), F.col("entity")
    seed = F.sha2(F.concat_ws("\0", F.lit(key), kind, value, F.lit(attempt)), 256)
    longer = F.lit("" if attempt < 4 else "x" * (attempt // 4))  # short addresses may run out
    email = F.concat(_letters(seed, F.substring_index(value, "@", 1)), longer, F.lit("@example."), F.element_at(F.array(*map(F.lit, ("com", "net", "org"))), _pick(seed, 30, 3) + 1))
    return (F.when(kind == "email", email).when(kind == "ip", _octets(seed, value if attempt < 8 else F.lit("100.100.100.100")))
            .when(kind == "card", _card(seed, value)).when(kind.isin("phone", "ssn"), _digits(seed, value)).otherwise(_word(seed, kind, attempt)))


def surrogate_table(entities: DataFrame, key: str) -> DataFrame:
    """Distinct ``entities`` (kind, entity) with their ``surrogate``, unique within a kind and no entity itself.

    A surrogate that is taken, or that occurs as an entity, is drawn again from another hash.
    """
    entities = checkpoint(entities.distinct())
    real = entities.select("kind", F.col("entity").alias("surrogate"))
    open_, done = entities, None
    for attempt in count():
        drawn = checkpoint(open_.select("kind", "entity", _draw(key, attempt).alias("surrogate")))
        first = F.row_number().over(Window.partitionBy("kind", "surrogate").orderBy("entity")) == 1
        taken = real if done is None else real.unionByName(done.select("kind", "surrogate"))
        good = drawn.withColumn("first", first).where("first").drop("first").join(taken, ["kind", "surrogate"], "left_anti")
        good = checkpoint(good.select("kind", "entity", "surrogate"))
        done = good if done is None else done.unionByName(good)
        open_ = drawn.join(good, ["kind", "entity"], "left_anti").select("kind", "entity")
        if open_.isEmpty():
            return done


def _parts(value: Column) -> Column:
    """Kinds and entities in one found string: addresses in lower case, numbers without format, names by word.

    A phone number is known by its last ten digits, without a country code that stands apart.
    """
    digits = F.regexp_replace(value, "[^0-9]", "")
    is_kind = {k: value.rlike(f"^(?:{p})$") for k, p in PATTERNS.items()}
    script = F.when(value.rlike(r"\p{IsCyrillic}"), "cyrillic_").otherwise("latin_")
    gender = F.when(value.rlike(f"(?:^| )(?:{_TITLES['f']}) "), "given_f").when(value.rlike(f"(?:^| )(?:{_TITLES['m']}) "), "given_m").otherwise("given")
    words = F.split(F.regexp_replace(value, f"^{_TITLE}++", ""), " ")
    local = F.regexp_replace(F.regexp_replace(value, r"^\+[0-9]{1,3}[ .-]", ""), "[^0-9]", "")
    part = lambda kind, entity: F.struct(F.lit(kind).alias("kind") if isinstance(kind, str) else kind.alias("kind"), entity.alias("entity"))
    name = F.when(F.size(words) == 2, F.array(part(F.concat(script, gender), F.get(words, F.lit(0))), part(F.concat(script, F.lit("family")), F.get(words, F.lit(1))))
                  ).otherwise(F.array(part(F.concat(script, F.lit("family")), F.get(words, F.lit(0)))))
    return (F.when(is_kind["email"], F.array(part("email", F.lower(value)))).when(is_kind["ip"], F.array(part("ip", value)))
            .when(is_kind["card"], F.array(part("card", digits))).when(is_kind["ssn"], F.array(part("ssn", digits)))
            .when(is_kind["phone"], F.array(part("phone", F.substring(local, -10, 10)))).otherwise(name))


def _formatted(value: Column, surrogates: Column) -> Column:
    """The surrogates in the format of the found string: digits one by one from the right, names after their titles."""
    drawn = F.get(surrogates, F.lit(0))

    def one(char: Column, i: Column) -> Column:
        after = F.length(F.regexp_replace(F.substring(value, i + 1, F.length(value)), "[^0-9]", ""))
        return F.when(char.rlike("[0-9]") & (after <= F.length(drawn)), F.substring(drawn, F.length(drawn) - after + 1, F.lit(1))).otherwise(char)

    numbers = F.array_join(F.transform(F.split(value, ""), one), "")
    return (F.when(value.contains("@") | value.rlike(f"^(?:{PATTERNS['ip']})$"), drawn).when(value.rlike("[0-9]"), numbers)
            .otherwise(F.concat(F.regexp_extract(value, f"^{_TITLE}++", 0), F.array_join(surrogates, " "))))


def _mentions(text: Column, names: Column) -> Column:
    """(text, n): ``text`` with the words of ``names`` (entity, surrogate) replaced, and how many there were."""
    word = rf"(?<!\p{{L}}){_NAME}"
    found = F.transform(F.regexp_extract_all(text, F.lit(word), F.lit(0)), lambda w: F.struct(w.alias("old"), F.get(F.filter(names, lambda name: name["entity"] == w), F.lit(0))["surrogate"].alias("new")))
    merged = F.zip_with(F.split(text, word, -1), found, lambda a, b: F.concat(a, F.coalesce(b["new"], b["old"], F.lit(""))))
    return F.struct(F.array_join(merged, "").alias("text"), F.size(F.filter(found, lambda w: w["new"].isNotNull())).alias("n"))


def replace_personal_data(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """``docs`` with personal data in ``text_col`` replaced, and ``n_replaced`` (int), how many were found.

    ``key`` decides the surrogates: the same key and entities give the same ones.  Texts without entities,
    NULL ones too, are passed on as they are and aren't shuffled.  All rows and other columns stay as they
    come; a column named ``n_replaced`` is replaced.
    """
    docs = docs.drop("n_replaced")
    text = F.col(f"`{text_col}`")
    has = F.coalesce(text.rlike(HINT) & text.rlike(ENTITY), F.lit(False))
    found = docs.where(has).select(F.sha2(text, 256).alias("_text"), F.regexp_extract_all(text, F.lit(ENTITY), F.lit(0)).alias("values"))
    found = checkpoint(found.groupBy("_text").agg(F.first("values").alias("values")))
    values = checkpoint(found.select(F.explode("values").alias("value")).distinct().select("value", _parts(F.col("value")).alias("parts")))
    parts = values.select("value", F.posexplode("parts").alias("place", "part")).select("value", "place", "part.*")
    table = surrogate_table(parts.select("kind", "entity"), key)
    is_name = F.col("kind").rlike("^(?:latin|cyrillic)_")
    drawn = parts.join(table, ["kind", "entity"]).groupBy("value").agg(
        F.array_sort(F.collect_list(F.struct("place", "surrogate"))).alias("drawn"), F.collect_set(F.when(is_name, F.struct("entity", "surrogate"))).alias("names"))
    drawn = drawn.select("value", _formatted(F.col("value"), F.col("drawn.surrogate")).alias("new"), "names")
    new = found.select("_text", F.posexplode("values").alias("place", "value")).join(drawn, "value")
    new = checkpoint(new.groupBy("_text").agg(
        F.array_sort(F.collect_list(F.struct("place", "new"))).alias("_new"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("names")))).alias("_names")))
    between = F.transform(F.split(text, ENTITY, -1), lambda piece: F.when(F.size("_names") > 0, _mentions(piece, F.col("_names"))).otherwise(F.struct(piece.alias("text"), F.lit(0).alias("n"))))
    merged = F.array_join(F.zip_with(F.col("_between.text"), F.col("_new.new"), lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    n_replaced = F.size("_new") + F.aggregate("_between.n", F.lit(0), lambda total, n: total + n)
    rest = [F.col(f"`{c}`") for c in docs.columns]
    changed = docs.where(has).withColumn("_text", F.sha2(text, 256)).join(new, "_text").withColumn("_between", between).select(
        *[merged.alias(c) if c == text_col else F.col(f"`{c}`") for c in docs.columns], n_replaced.alias("n_replaced"))
    return docs.where(~has).select(*rest, F.lit(0).alias("n_replaced")).unionByName(changed)


def documents_with_surrogates(docs: DataFrame, key: str = "documents") -> DataFrame:
    """Documents with surrogates for personal data; ``n_chars`` follows the new text."""
    docs = replace_personal_data(docs, key)
    return docs.withColumn("n_chars", F.when(F.col("n_replaced") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars")))


def documents_without_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents with surrogates for personal data, and how many were put in."""
    return documents_with_surrogates(spark.read.parquet(f"{source_dir}/documents.parquet"))
