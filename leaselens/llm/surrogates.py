"""Replacement of personal data by keyed surrogates, in DataFrame functions only.

E-mail addresses, IPv4 addresses, phone and payment card numbers, long secret keys and
names after a form of address are found by one pattern. Each gets a surrogate of its own kind:
the same layout of digits and letters, a valid address or check digit, a family name in the same
script and a given name of the gender that the form of address tells. Surrogates follow from a
secret key, so an entity has the same one wherever it occurs. The table of distinct entities is
checked for surrogates that two entities share, or that occur as an entity themselves; those are
drawn again until all differ.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leaselens.llm.tables import read_corpus, shared_checkpoint

EMAIL = r"(?<![\w.%+-])[\w.%+-]++@[\w-]+(?:\.[\w-]+)+"
# Hexadecimal digests, upper-case keys, mixed-case keys with two digits or more, and 40-character keys in base 64.
SECRET = (r"(?<!\w)(?=\w{16})(?:(?=[A-Fa-f]*\d)(?=\d*[A-Fa-f])[0-9A-Fa-f]{16,128}|(?=[A-Z]*\d)(?=\d*[A-Z])[0-9A-Z]{16,128}"
          r"|(?=\w*[a-z])(?=\w*[A-Z])(?=(?:[A-Za-z_]*\d){2})\w{20,128})(?!\w)"
          r"|(?<![\w/+.=-])(?=[\w/+]{40}(?![\w/+]))(?=[\w/+]*[a-z])(?=[\w/+]*[A-Z])(?=[\w/+]*\d)[A-Za-z0-9/+]{40}")
# Four numbers up to 255 that aren't a version.
OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
ADDRESS = rf"(?<![\w.])(?<![Vv]ersion )(?:{OCTET}\.){{3}}{OCTET}(?!\.?\w)"
# Three groups that aren't part of four numbers with dots; international numbers, of a fixed length where the country has one; an area code
# with 0 and the rest in one piece; and pairs of digits after 0 and a digit, or after three digits.
PHONE = (r"(?<![\w+])(?:(?<!\d\.)(?!(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d))(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\) ?|\d{2,4}[ .-])\d{3,4}[ .-]\d{3,4}"
         r"|\+(?:1(?:[ ./()-]{0,2}\d){10}|3[34](?: ?\(0\))?(?:[ .-]?\d){9}|[2-9](?:[ ./()-]{0,2}\d){8,14})"
         r"|0[1-9]\d{1,3}[ /-]\d{5,8}|(?:0[1-9](?=(?:.\d\d){4}(?!\d))|[6-9]\d\d(?=.\d\d.\d\d.\d\d(?!.?\d)))(?<gap>[ .-])\d\d(?:\k<gap>\d\d){2,3})(?!\w)")
CARD = r"(?<!\w)\d(?:[ -]?\d){12,18}(?!\w)"
# Forms of address for men and for women.
MALE = r"Mr|Herr|Monsieur|Señor|Господин|Κύριος"
FEMALE = r"Mrs|Ms|Miss|Frau|Madame|Señora|Госпожа|Κυρία"
# A capitalized word, also hyphenated or with an apostrophe, and what can stand inside a family name.
WORD = r"\p{Lu}(?:[\p{L}\p{M}]|-\p{L}|['’]\p{Lu})+"
PARTICLE = "von|van|vom|zu|der|den|de|del|della|di|da|dos|du|la|le"
NAME = rf"(?<!\w)(?:{MALE}|{FEMALE})\.? (?:(?:{WORD}|\p{{Lu}}\.?|{PARTICLE}) ){{0,5}}{WORD}"
# The form of address, given names if any, and the family name.
NAME_PARTS = rf"^(\S+ )(?:(.+?) )??((?:(?:{PARTICLE}) )*{WORD})$"
# Country codes, which surrogates of phone numbers keep.
COUNTRY = "^[+](?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3})"
ENTITY = "|".join(f"(?:{p})" for p in (EMAIL, SECRET, ADDRESS, CARD, PHONE, NAME))

# Given names by script and gender, and syllables of which family names are made.
GIVEN = {
    "latin": (["Adam", "Daniel", "Felix", "Leon", "Martin", "Oscar", "Simon", "Victor"],
              ["Alma", "Clara", "Elena", "Julia", "Laura", "Maria", "Nora", "Vera"]),
    "cyrillic": (["Антон", "Борис", "Иван", "Максим", "Олег", "Павел", "Роман", "Юрий"],
                 ["Алла", "Вера", "Дарья", "Инна", "Лидия", "Мария", "Нина", "Ольга"]),
    "greek": (["Ανδρέας", "Γιώργος", "Δημήτρης", "Κώστας", "Μάριος", "Νίκος", "Πέτρος", "Σπύρος"],
              ["Άννα", "Ελένη", "Ζωή", "Ιωάννα", "Κατερίνα", "Μαρία", "Σοφία", "Χριστίνα"]),
}
SYLLABLES = {
    "latin": ["ba", "co", "da", "fe", "ga", "ho", "ka", "le", "mi", "no", "pe", "ra", "so", "ta", "vi", "zu"],
    "cyrillic": ["ба", "во", "га", "де", "жа", "зо", "ка", "ле", "ми", "но", "пе", "ра", "со", "та", "фи", "чу"],
    "greek": ["βα", "γο", "δα", "ζε", "θα", "κο", "λα", "με", "νι", "ξο", "πε", "ρα", "σο", "τα", "φι", "χυ"],
}


def sql_list(values: list[str]) -> str:
    return "array(" + ", ".join(f"'{v}'" for v in values) + ")"


def by_script(values: dict[str, str], text: str) -> str:
    r"""The expression for the script that ``text`` is written in."""
    return (f"CASE WHEN {text} RLIKE '\\\\p{{IsCyrillic}}' THEN {values['cyrillic']} "
            f"WHEN {text} RLIKE '\\\\p{{IsGreek}}' THEN {values['greek']} ELSE {values['latin']} END")


def kind(entity: Column) -> Column:
    full = lambda pattern: entity.rlike(f"^(?:{pattern})$")
    return (F.when(full(EMAIL), "email").when(full(NAME), "name").when(full(SECRET), "secret")
            .when(full(ADDRESS), "address").when(full(CARD), "card").otherwise("phone"))


def identity(entity: Column) -> Column:
    """What two mentions of one entity have in common: the key as written where its case matters,
    or the text in lower case."""
    return F.when((kind(entity) == "secret") & ~entity.rlike("^[0-9A-Fa-f]+$"), entity).otherwise(F.lower(entity))


def is_entity(mention: str) -> Column:
    """False for long numbers without the check digit of a payment card: article numbers, time stamps."""
    doubled = "IF((length(d) - i) % 2 = 1, 2 * int(substring(d, i, 1)), int(substring(d, i, 1)))"
    valid = f"""element_at(transform(array(regexp_replace({mention}, '[^0-9]', '')), d ->
        aggregate(transform(sequence(1, length(d)), i -> {doubled}), 0, (a, x) -> a + x - IF(x > 9, 9, 0)) % 10 = 0), 1)"""
    return F.when(kind(F.col(mention)) == "card", F.expr(valid)).otherwise(True)


def named_parts(mentions: DataFrame) -> DataFrame:
    """``_text_key, mention`` with ``kind, identity`` of everything in it that gets a surrogate, and
    the form of address to put ``before`` that.

    A family name is one entity wherever it occurs. A given name is one among the men or the women
    of its family, whatever the form of address; its kind names these.
    """
    mention = F.col("mention")
    part = lambda i: F.regexp_extract(mention, NAME_PARTS, i)
    row = lambda kind, identity, before: F.struct(kind.alias("kind"), identity.alias("identity"), before.alias("before"))
    gender = F.when(mention.rlike(f"^(?:{MALE})[. ]"), "m").otherwise("f")
    family = lambda before: row(F.lit("name"), part(3), before)
    given = row(F.concat_ws(" ", F.lit("given"), gender, part(3)), F.regexp_replace(part(2), "[.]", ""), part(1))
    parts = (F.when(kind(mention) != "name", F.array(row(kind(mention), identity(mention), F.lit(""))))
             .when(part(2) == "", F.array(family(part(1)))).otherwise(F.array(given, family(F.lit("")))))
    return mentions.select("_text_key", "mention", F.inline(parts))


def draw(key: str) -> str:
    """A surrogate for columns ``kind``, ``identity`` and ``attempt``, from 64 keyed hex digits."""
    digest = "sha2(concat_ws('|', '{key}', kind, identity, attempt), 256)".format(key=key.replace("\\", "\\\\").replace("'", "\\'"))
    nibble = lambda i: f"CAST(conv(substring(digest, {i}, 1), 16, 10) AS INT)"
    byte = lambda i: f"CAST(conv(substring(digest, {i}, 2), 16, 10) AS INT)"
    # Digit for digit and letter for letter; marks stay. Places past 64 read the digest again.
    place = "1 + (i - 1) % 64"
    same_layout = lambda text, letter: f"""array_join(transform(sequence(1, length({text})), i -> CASE
        WHEN substring({text}, i, 1) BETWEEN '0' AND '9' THEN CAST({nibble(place)} % 10 AS STRING)
        WHEN substring({text}, i, 1) RLIKE '\\\\p{{L}}' THEN {letter} ELSE substring({text}, i, 1) END), '')"""
    letter = f"substring('abcdefghijklmnopqrstuvwxyz', 1 + ({byte('1 + (i * 7) % 63')}) % 26, 1)"
    hex_letter = f"substring('abcdef', 1 + {nibble(place)} % 6, 1)"
    key_letter = f"""CASE WHEN identity RLIKE '^[0-9a-f]+$' THEN {hex_letter}
        WHEN substring(identity, i, 1) BETWEEN 'A' AND 'Z' THEN upper({letter}) ELSE {letter} END"""
    local = "substring_index(identity, '@', 1)"
    more = "IF(attempt > 2, substring(digest, 33, 2 * attempt), '')"  # short ones run out of free surrogates
    country = f"regexp_extract(identity, '{COUNTRY}', 0)"
    body = f"substring(identity, 1 + length({country}))"
    doubled = "IF((length(d) - i) % 2 = 0, 2 * int(substring(d, i, 1)), int(substring(d, i, 1)))"
    check = f"""element_at(transform(array(regexp_replace(c, '[^0-9]', '')), d ->
        (10 - aggregate(transform(sequence(1, length(d)), i -> {doubled}), 0, (a, x) -> a + x - IF(x > 9, 9, 0)) % 10) % 10), 1)"""
    card = f"""element_at(transform(array(concat(substring(identity, 1, 1),
        {same_layout('substring(identity, 2, length(identity) - 2)', "''")})), c -> concat(c, {check})), 1)"""
    family = by_script({s: f"initcap(array_join(transform(sequence(1, 4 + attempt), i -> element_at({sql_list(v)}, 1 + {nibble(place)})), ''))"
                        for s, v in SYLLABLES.items()}, "identity")
    # A plain given name at first; one of eight is soon taken in a large family, so syllables are added.
    given = by_script({s: f"""concat(element_at(IF(kind LIKE 'given m%', {sql_list(a)}, {sql_list(b)}), 1 + {nibble(1)} % 8), IF(attempt = 0, '',
        array_join(transform(sequence(1, 2 * attempt), i -> element_at({sql_list(SYLLABLES[s])}, 1 + {nibble('1 + i % 64')})), '')))"""
                       for s, (a, b) in GIVEN.items()}, "identity")
    return f"""element_at(transform(array({digest}), digest -> CASE substring_index(kind, ' ', 1)
        WHEN 'email' THEN concat({same_layout(local, letter)}, {more}, '@example.', substring_index(identity, '.', -1))
        WHEN 'secret' THEN {same_layout('identity', key_letter)}
        WHEN 'address' THEN concat_ws('.', 1 + {byte(1)} % 223, {byte(3)}, {byte(5)}, {byte(7)})
        WHEN 'card' THEN {card}
        WHEN 'name' THEN {family}
        WHEN 'given' THEN {given}
        ELSE concat({country}, {same_layout(body, "''")}) END), 1)"""


def distinct_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """``kind, identity, surrogate`` for distinct ``entities(kind, identity)``. Of entities with
    one surrogate the first keeps it; the others, and those whose surrogate is an entity too,
    draw again."""
    drawn = entities.withColumn("attempt", F.lit(0))
    while True:
        drawn = shared_checkpoint(drawn.select("kind", "identity", "attempt").withColumn("surrogate", F.expr(draw(key))))
        keeper = drawn.groupBy("kind", "surrogate").agg(F.min(F.struct("attempt", "identity")).identity.alias("keeper"))
        real = entities.select("kind", F.col("identity").alias("taken"))
        judged = drawn.join(keeper, ["kind", "surrogate"]).join(
            real, (drawn.kind == real.kind) & (F.lower("surrogate") == F.lower("taken")), "left").select(
            drawn.kind, "identity", "attempt", "surrogate", F.expr("identity != keeper OR taken IS NOT NULL").alias("again"))
        judged = judged.distinct()
        if judged.filter("again").isEmpty():
            return drawn.select("kind", "identity", "surrogate")
        drawn = judged.withColumn("attempt", F.col("attempt") + F.col("again").cast("int"))


def replace_personal_data(documents: DataFrame, key: str) -> DataFrame:
    """``documents(text, ...)`` with all personal data in ``text`` replaced, and ``n_replaced``.

    Null and empty texts stay as they are. Texts are searched once, and only those with an entity are shuffled. An existing
    column ``n_replaced`` is replaced; all others are kept.
    """
    columns = [c for c in documents.columns if c != "n_replaced"]
    found = shared_checkpoint(documents.select(*columns).withColumn("_found", F.regexp_extract_all("text", F.lit(ENTITY), F.lit(0))))
    clean = found.filter("text IS NULL OR size(_found) = 0").select(*columns, F.lit(0).alias("n_replaced"))
    marked = found.filter("size(_found) > 0").withColumn("_text_key", F.md5("text"))

    mentions = shared_checkpoint(
        named_parts(marked.select("_text_key", F.explode("_found").alias("mention")).distinct().filter(is_entity("mention"))))
    surrogates = distinct_surrogates(mentions.select("kind", "identity").distinct(), key)
    rewritten = mentions.join(surrogates, ["kind", "identity"]).withColumn(
        "to", F.expr("concat(before, IF(kind = 'secret' AND mention = upper(mention), upper(surrogate), surrogate))")).groupBy("_text_key").agg(
        F.expr("map_from_entries(collect_list(struct(mention, to)) FILTER (WHERE kind NOT LIKE 'given %')) AS _to"),
        F.expr("map_from_entries(collect_list(struct(mention, concat(to, ' '))) FILTER (WHERE kind LIKE 'given %')) AS _given"))

    # The text between the mentions, and after each piece but the last the mention's surrogate, or
    # the mention itself if it is none.
    between = F.split("text", ENTITY, -1)
    text = F.array_join(F.zip_with(between, F.transform("_found", lambda m: F.coalesce(F.concat(F.coalesce(F.col("_given")[m], F.lit("")), F.col("_to")[m]), m)),
                                   lambda piece, to: F.concat(piece, F.coalesce(to, F.lit("")))), "")
    n_replaced = F.size(F.filter("_found", lambda m: F.col("_to")[m].isNotNull()))
    replaced = marked.join(rewritten, "_text_key", "left").withColumns({"text": text, "n_replaced": n_replaced})
    return clean.unionByName(replaced.select(*columns, "n_replaced"))


def surrogates_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its personal data replaced."""
    return replace_personal_data(read_corpus(spark, data_dir, "documents").select("doc_id", "text"), "corpus-release")
