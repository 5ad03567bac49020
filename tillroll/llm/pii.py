"""Replacement of personal data by consistent surrogates, with DataFrame functions only."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage
from .common import free_names, stored

#: What is looked for, in order of preference where two kinds would match at one place.
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]{1,64}@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){1,8}",
    "ip": r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d)",
    "card": r"(?<!\d)[3-6]\d{3}(?:[ -]?\d{4}){2}[ -]?\d{1,4}(?!\d)",
    "ssn": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "phone": r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)|\d{2,4})[ .-]\d{3,4}[ .-]\d{3,4}(?!\d)|(?<!\w)\+\d{8,15}(?!\d)",
    "man": r"(?<!\p{L})(?:Mr\.?|Herr|Monsieur|Señor|Господин) \p{Lu}\p{Ll}{1,30}(?: \p{Lu}\p{Ll}{1,30})?",
    "woman": r"(?<!\p{L})(?:Mrs\.?|Ms\.?|Miss|Frau|Madame|Señora|Госпожа) \p{Lu}\p{Ll}{1,30}(?: \p{Lu}\p{Ll}{1,30})?",
}
ANY = "|".join(f"(?:{p})" for p in PATTERNS.values())

#: Given names for surrogates, by gender and script.
NAMES = {
    ("man", "latin"): ["Adam", "Bruno", "David", "Emil", "Felix", "Hugo", "Leo", "Martin", "Oscar", "Paul", "Simon", "Victor"],
    ("woman", "latin"): ["Alma", "Clara", "Diana", "Emma", "Flora", "Irene", "Julia", "Laura", "Marta", "Nora", "Olivia", "Sara"],
    ("man", "cyrillic"): ["Антон", "Борис", "Виктор", "Глеб", "Денис", "Егор", "Иван", "Лев", "Максим", "Олег", "Павел", "Роман"],
    ("woman", "cyrillic"): ["Алла", "Вера", "Галина", "Дарья", "Елена", "Жанна", "Ирина", "Лидия", "Мария", "Нина", "Ольга", "Юлия"],
}
#: Syllables that surnames are made of, by script.
SYLLABLES = {
    "latin": ["ba", "be", "da", "do", "fe", "ga", "ka", "la", "le", "ma", "mo", "na", "ra", "ro", "ta", "ve"],
    "cyrillic": ["ба", "бе", "да", "до", "фе", "га", "ка", "ла", "ле", "ма", "мо", "на", "ра", "ро", "та", "ве"],
}

#: Rounds in which a value that met a taken surrogate gets another; never reached while surrogates are left.
MOST_ROUNDS = 100


def kind_of(mention: Column) -> Column:
    """Kind of a match; null for a long number whose check digit isn't that of a card."""

    def fits(kind: str, pattern: str) -> Column:
        whole = F.regexp_extract(mention, f"^(?:{pattern})$", 0) != ""
        return whole & F.call_function("luhn_check", F.regexp_replace(mention, r"\D", "")) if kind == "card" else whole

    return F.coalesce(*(F.when(fits(k, p), F.lit(k)) for k, p in PATTERNS.items()))


def entity_of(kind: Column, mention: Column) -> Column:
    """What all spellings of one value share: digits only for numbers, lower case for addresses, no title for names."""
    return (
        F.when(kind.isin("card", "ssn", "phone"), F.regexp_replace(mention, r"\D", ""))
        .when(kind.isin("man", "woman"), F.regexp_replace(mention, r"^\S+ ", ""))
        .otherwise(F.lower(mention))
    )


def _hex_digit(code: Column, i: Column | int) -> Column:
    """Value of the i-th hexadecimal digit of a keyed code, from 0."""
    return F.conv(F.substring(code, (F.lit(i) if isinstance(i, int) else i) % 64 + 1, F.lit(1)), 16, 10).cast("int")


def _byte(code: Column, i: int) -> Column:
    return 16 * _hex_digit(code, 2 * i) + _hex_digit(code, 2 * i + 1)


def _same_shape(value: Column, code: Column) -> Column:
    """``value`` with every digit and ASCII letter replaced by another of its class."""

    def swap(char: Column, i: Column) -> Column:
        n = _hex_digit(code, i) + 16 * _hex_digit(code, i + 31)
        return (
            F.when(char.between("0", "9"), (n % 10).cast("string"))
            .when(char.between("a", "z"), F.char(97 + n % 26))
            .otherwise(char)
        )

    return F.array_join(F.transform(F.split(value, ""), swap), "")


def _with_check_digit(number: Column) -> Column:
    """A card number whose last digit makes the usual (Luhn) check sum right."""
    body = F.substring(number, F.lit(1), F.length(number) - 1)
    digits = F.transform(F.split(F.reverse(body), ""), lambda d, i: d.cast("int") * F.when(i % 2 == 0, 2).otherwise(1))
    total = F.aggregate(digits, F.lit(0), lambda s, d: s + F.when(d > 9, d - 9).otherwise(d))
    return F.concat(body, ((10 - total % 10) % 10).cast("string"))


def surrogate(kind: Column, entity: Column, code: Column, longer: int = 0) -> Column:
    """Replacement of an entity, drawn by ``code`` (64 hexadecimal digits).

    Addresses go to names and networks that are reserved for examples or unused. Mail
    addresses, phone numbers and surnames get ``longer`` characters or syllables more than
    they need, for values whose own shape has too few others.
    """
    more = F.substring(F.reverse(code), 1, longer)
    local, host = F.substring_index(entity, "@", 1), F.element_at(F.split(F.substring_index(entity, "@", -1), r"\."), 1)
    email = F.concat(_same_shape(local, code), more, F.lit("@"), _same_shape(host, F.reverse(code)), F.lit(".example.org"))
    ip = F.concat_ws(".", (240 + _hex_digit(code, 0)).cast("string"), *(_byte(code, i).cast("string") for i in (1, 2, 3)))
    first = F.substring(entity, 1, 1)
    card = _with_check_digit(F.concat(first, F.substring(_same_shape(entity, code), 2, 30)))
    ssn = F.concat(F.lit("9"), F.substring(_same_shape(entity, code), 2, 8))  # no number starts with 9
    phone = F.concat(first, F.substring(_same_shape(entity, code), 2, 30), F.translate(more, "abcdef", "012345"))
    names = F.lit(None).cast("string")
    for (gender, script), given in NAMES.items():
        syllables = F.array(*map(F.lit, SYLLABLES[script]))
        surname = F.initcap(F.concat(*(F.get(syllables, _hex_digit(code, i)) for i in range(2, 8 + longer))))
        name = F.get(F.array(*map(F.lit, given)), _byte(code, 0) % len(given))
        full = F.when(F.contains(entity, F.lit(" ")), F.concat_ws(" ", name, surname)).otherwise(surname)
        fits = (kind == gender) & (F.rlike(entity, F.lit(r"\p{IsCyrillic}")) == (script == "cyrillic"))
        names = F.when(fits, full).otherwise(names)
    made = {"email": email, "ip": ip, "card": card, "ssn": ssn, "phone": phone}
    return reduce(lambda rest, k: F.when(kind == k, made[k]).otherwise(rest), made, names)


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """``kind``, ``entity``, ``surrogate`` for distinct entities: no two share one, and none is an entity itself.

    Codes depend on ``key``, so surrogates can't be traced without it. Where several
    entities draw the same surrogate the first by text keeps it, and the others draw again,
    each time a longer one.
    """
    waiting, done = entities.withColumn("surrogate", F.lit(None).cast("string")), None
    for attempt in range(MOST_ROUNDS):
        code = F.sha2(F.concat_ws("|", F.lit(key), F.lit(str(attempt)), "kind", "entity"), 256)
        drawn = waiting.select("kind", "entity", surrogate(F.col("kind"), F.col("entity"), code, min(4 * attempt, 32)).alias("surrogate"))
        free = drawn.groupBy("kind", "surrogate").agg(F.min("entity").alias("entity"))
        free = free.join(entities.select("kind", F.col("entity").alias("surrogate")), ["kind", "surrogate"], "left_anti")
        if done is not None:
            free = free.join(done.select("kind", "surrogate"), ["kind", "surrogate"], "left_anti")
        free = cut_lineage(free.select("kind", "entity", "surrogate"))
        done = free if done is None else done.union(free)
        waiting = cut_lineage(waiting.join(free.select("kind", "entity"), ["kind", "entity"], "left_anti"))
        if waiting.isEmpty():
            return done
    raise RuntimeError("too few surrogates for the entities found")


def _in_format(kind: Column, mention: Column, new: Column) -> Column:
    """The surrogate written as the mention is: its separators for numbers, its title for names."""
    digit = F.lit("[0-9]")
    placed = F.aggregate(
        F.split(mention, ""), F.struct(F.lit("").alias("text"), F.lit(1).alias("next")),
        lambda s, char: F.when(
            F.rlike(char, digit), F.struct(F.concat(s["text"], F.substring(new, s["next"], F.lit(1))).alias("text"), (s["next"] + 1).alias("next"))
        ).otherwise(F.struct(F.concat(s["text"], char).alias("text"), s["next"].alias("next"))),
        lambda s: F.concat(s["text"], F.substring(new, s["next"], F.lit(2**31 - 1))),
    )
    return (
        F.when(kind.isin("card", "ssn", "phone"), placed)
        .when(kind.isin("man", "woman"), F.concat_ws(" ", F.substring_index(mention, " ", 1), new))
        .otherwise(new)
    )


def _link_people(found: DataFrame) -> DataFrame:
    """``found`` with surnames linked to the full names of their text, and ``aliases`` to replace without a title.

    A titled surname takes the surrogate surname of the first full name with it, one of
    the same gender if there is any. A surname alone takes that of the first full name.
    """
    person, full = F.col("kind").isin("man", "woman"), F.contains("entity", F.lit(" "))
    people = found.where(person).withColumn("surname", F.substring_index("entity", " ", -1))
    family = Window.partitionBy("text_key", "text_key2", "surname")
    new_surname, full_place = F.substring_index("surrogate", " ", -1), F.when(full, F.col("place"))
    people = (
        people.withColumn("of_gender", F.min_by(new_surname, full_place).over(Window.partitionBy("text_key", "text_key2", "surname", "kind")))
        .withColumn("of_family", F.min_by(new_surname, full_place).over(family))
        .withColumn("of_first", F.min_by(new_surname, F.col("place")).over(family))
    )

    def alias(name: Column, new: Column) -> Column:
        return F.struct((-F.length(name)).alias("order"), name.alias("name"), new.alias("new"))

    short = alias(F.col("surname"), F.coalesce("of_family", "of_first"))
    linked = people.withColumn("aliases", F.when(full, F.array(alias(F.col("entity"), F.col("surrogate")), short)).otherwise(F.array(short)))
    linked = linked.withColumn("surrogate", F.when(full, F.col("surrogate")).otherwise(F.coalesce("of_gender", "of_family", "surrogate")))
    return found.where(~person).unionByName(linked.drop("surname", "of_gender", "of_family", "of_first"), allowMissingColumns=True)


def replace_personal_data(docs: DataFrame, key: str, count: str | None = None) -> DataFrame:
    """``docs`` with e-mail and IP addresses, card, social security and phone numbers, and titled names replaced.

    One value has one surrogate of its kind in all documents, whatever way it is written,
    and different values have different ones. Texts without personal data stay as they
    are, null included. In a text, a surname is linked to the full name that it has with a
    title, and both are replaced where they are repeated without one; a given name alone
    stays. ``count`` names a column to add with the number of replacements.
    Repeated rows are changed alike; other columns stay.
    """
    text_key, new, number, aliases = free_names(docs, "_text_key", "_new", "_number", "_aliases")
    hashed = F.xxhash64("text")
    mentions = stored(
        docs.where(F.rlike("text", F.lit(ANY)))
        .select("text", hashed.alias("text_key"), F.xxhash64(F.lit(1), F.col("text")).alias("text_key2")).select("text_key", "text_key2", F.posexplode(F.regexp_extract_all("text", F.lit(ANY), 0)).alias("place", "mention"))
        .distinct()
        .withColumn("kind", kind_of(F.col("mention")))
        .withColumn("entity", entity_of(F.col("kind"), F.col("mention"))),
        "pii-mentions",
    )
    surrogates = stored(assign_surrogates(stored(mentions.where("kind IS NOT NULL").select("kind", "entity").distinct(), "pii-entities"), key), "pii-surrogates")
    replaced = _link_people(mentions.join(surrogates, ["kind", "entity"])).withColumn("new", _in_format(F.col("kind"), F.col("mention"), F.col("surrogate")))
    left = mentions.where("kind IS NULL").withColumn("new", F.col("mention"))
    by_text = stored(
        replaced.unionByName(left, allowMissingColumns=True)
        .select("text_key", "text_key2", F.struct("place", "new", F.col("kind").isNotNull().alias("changed")).alias("new"), "aliases")
        .groupBy(F.col("text_key").alias(text_key), F.col("text_key2").alias(number))
        .agg(F.array_sort(F.collect_list("new")).alias(new), F.array_sort(F.flatten(F.collect_set("aliases"))).alias(aliases)),
        "pii-replacements",
    )
    # a merge join at every size: broadcasting few replacements and shuffling the texts for many would be two plans
    joined = docs.join(by_text.hint("merge"), (hashed == F.col(text_key)) & (F.xxhash64(F.lit(1), F.col("text")) == F.col(number)), "left")
    # longer names come first, so that a full name isn't taken for its surname
    names = F.concat(F.lit(r"(?<!\p{L})(?:"), F.array_join(F.array_distinct(F.transform(aliases, lambda a: a["name"])), "|"), F.lit(r")(?!\p{L})"))

    def without_names(piece: Column) -> Column:
        repeats = F.transform(F.regexp_extract_all(piece, names, F.lit(0)), lambda m: F.get(F.filter(aliases, lambda a: a["name"] == m), F.lit(0))["new"])
        return F.array_join(F.zip_with(F.split(piece, names, -1), repeats, lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")

    found_between = F.split("text", ANY, -1)
    between = F.when(F.size(aliases) > 0, F.transform(found_between, without_names)).otherwise(found_between)
    repeated = F.when(F.size(aliases) > 0, F.aggregate(found_between, F.lit(0), lambda n, piece: n + F.regexp_count(piece, names))).otherwise(0)
    pieces = F.zip_with(between, F.transform(new, lambda n: n["new"]), lambda a, b: F.concat(a, F.coalesce(b, F.lit(""))))
    text = F.when(F.col(new).isNull(), F.col("text")).otherwise(F.array_join(pieces, ""))
    extra = [F.when(F.col(new).isNull(), 0).otherwise(F.size(F.filter(new, lambda n: n["changed"])) + repeated).cast("long").alias(count)] if count else []
    return joined.select(*(text.alias(c) if c == "text" else docs[f"`{c}`"] for c in docs.columns), *extra)
