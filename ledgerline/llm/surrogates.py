"""Personal data replaced by surrogates of the same kind, with DataFrame functions only.

Entities are found by pattern in each whole text. Every distinct entity gets one surrogate, derived from a secret
key, so it reads the same wherever the entity occurs. Surrogates keep the entity's format: digits stay digits,
letters stay letters of their case, card numbers keep a valid check digit, addresses stay addresses, and names keep
their title, gender and script. Surrogates that collide with each other or with an entity of the corpus are drawn
again, so distinct entities stay distinct.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.staging import staged

EMAIL, ADDRESS, ADDRESS_V6, CARD, PHONE, ACCESS_KEY, SECRET, WOMAN, MAN = "email", "ip", "ipv6", "card", "phone", "access_key", "secret", "woman", "man"
_WOMEN = "Mrs|Ms|Miss|Madame|Mme|Frau|Señora|Sra|Госпожа|г-жа|Κυρία"
_MEN = "Mr|Monsieur|Herr|Señor|Sr|Господин|г-н|Κύριος"
_SECRETS = "password|passwd|pwd|token|secret|api_key|apikey"
# Initials with a full stop, perhaps with a name right after them; a name; or a bare initial before another name.
_INITIALS = r"(?:\p{Lu}\.-?)++"
_WORD = rf"(?:{_INITIALS}(?:\p{{Lu}}[\p{{L}}\p{{M}}'’-]++)?|\p{{Lu}}[\p{{L}}\p{{M}}'’-]++|\p{{Lu}}(?= \p{{Lu}}[\p{{L}}.]))"
# Possessive, so that a long run of capitalised words takes no stack.
_NAME = rf")\.? {_WORD}(?: {_WORD})*+"
_AFTER_KEYWORD = rf"(?<=\b(?i:{_SECRETS})[\"']? {{0,2}}[=:] {{0,2}}"
_HEX = "[0-9A-Fa-f]{1,4}"
# Kind of entity -> pattern. Where two fit at one place, the earlier one counts.
PATTERNS = {
    # In quotes up to the closing one, else up to white space, without the punctuation that ends a sentence or a list.
    SECRET: rf"(?<=[=: \"'])(?:{_AFTER_KEYWORD}\")[^\"\n]{{8,}}(?=\")|{_AFTER_KEYWORD}')[^'\n]{{8,}}(?=')|{_AFTER_KEYWORD}[\"']?)[^\s\"']{{7,}}[^\s\"'.,;:!?)\]}}>])",
    EMAIL: r"(?<![\p{L}\p{M}\p{N}_.+-])[\p{L}\p{N}_](?:[\p{L}\p{M}\p{N}_.+-]{0,62}[\p{L}\p{M}\p{N}_+-])?@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}\b",
    ACCESS_KEY: r"\bAKIA[0-9A-Z]{16}\b",
    ADDRESS: r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)",
    ADDRESS_V6: rf"(?<![\w:.])(?:(?:{_HEX}:){{7}}{_HEX}|(?=[A-Fa-f:]*\d){_HEX}(?::{_HEX}){{0,5}}::(?:{_HEX}(?::{_HEX}){{0,5}})?)(?![\w:])",
    PHONE: r"(?<![\w+])\+\d{1,3}[ -]?(?:\(\d{1,4}\)[ -]?)?\d{2,4}(?:[ -]?\d{2,4}){1,3}(?!\d)|(?<![\w.+-])(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}(?![\w-])",
    CARD: r"(?<![\d.-])(?:\d{4}([ -]?)\d{4}\1\d{4}\1\d{1,4}|3[47]\d{2}[ -]?\d{6}[ -]?\d{5})(?!\d)",
    WOMAN: r"(?<!\p{L})(?:" + _WOMEN + _NAME,
    MAN: r"(?<!\p{L})(?:" + _MEN + _NAME,
}
# Texts without any of these signs hold no entity; the check is much cheaper than the patterns.
_HINT = rf"@|\d|::|AKIA|(?i:{_SECRETS})|(?:{_WOMEN}|{_MEN})[. ]"
ENTITY = "|".join(f"(?:{p})" for p in PATTERNS.values())
# After so many draws, the format has hardly a free value left, and the number of the draw is added to it.
_DRAWS = 8


def _whole(entity: Column, kind: str) -> Column:
    """Whether an entity is of a kind; what stands before a secret is not part of it."""
    pattern = PATTERNS[kind]
    return F.lit(True) if kind == SECRET else entity.rlike(f"^(?:{pattern})$")


def kind_of(entity: Column) -> Column:
    order = [EMAIL, ACCESS_KEY, ADDRESS, ADDRESS_V6, PHONE, CARD, WOMAN, MAN]
    return reduce(lambda rest, kind: F.when(_whole(entity, kind), kind).otherwise(rest), reversed(order), F.lit(SECRET))


def _number(digest: Column, at: Column | int) -> Column:
    """A number below 65,536 from the ``at``-th place of a hexadecimal digest, which is read in a circle."""
    start = F.pmod(F.lit(at) * 3 if isinstance(at, int) else at * 3, F.lit(124)) + 1
    return F.conv(F.substring(digest, start, F.lit(4)), 16, 10).cast("int")


def _pick(letters: str, number: Column) -> Column:
    return F.substring(F.lit(letters), F.pmod(number, F.lit(len(letters))) + 1, F.lit(1))


def _same_format(text: Column, digest: Column, hexadecimal: Column | None = None) -> Column:
    """Each digit and letter replaced by an ASCII one of its class; other characters stay."""

    def other(character: Column, at: Column, given: Column) -> Column:
        number = _number(given["digest"], at + 1)
        plain = (F.when(character.rlike(r"\p{N}"), _pick("0123456789", number))
                 .when(character.rlike(r"\p{Lu}"), _pick("ABCDEFGHIJKLMNOPQRSTUVWXYZ", number))
                 .when(character.rlike(r"\p{L}"), _pick("abcdefghijklmnopqrstuvwxyz", number)).otherwise(character))
        return plain if hexadecimal is None else F.when(given["hexadecimal"], _pick("0123456789abcdef", number)).otherwise(plain)

    # As an array's only element, the digest is worked out once and not for each character.
    once = F.array(F.struct(digest.alias("digest"), (F.lit(False) if hexadecimal is None else hexadecimal).alias("hexadecimal")))
    return F.transform(once, lambda given: F.array_join(F.transform(F.split(text, ""), lambda c, at: other(c, at, given)), ""))[0]


def _card(entity: Column, digest: Column) -> Column:
    """A card number of the same grouping whose last digit makes the check sum (every second digit doubled) valid."""
    body = F.concat(F.left(entity, F.lit(1)), _same_format(F.substring(entity, F.lit(2), F.length(entity) - 2), digest))
    digits = F.reverse(F.regexp_replace(body, "[^0-9]", ""))

    def weight(at: Column) -> Column:
        digit = F.substring(digits, at, F.lit(1)).cast("int") * F.when(at % 2 == 1, 2).otherwise(1)
        return F.when(digit > 9, digit - 9).otherwise(digit)

    total = F.aggregate(F.transform(F.sequence(F.lit(1), F.length(digits)), weight), F.lit(0), lambda a, b: a + b)
    return F.concat(body, F.pmod(-total, F.lit(10)).cast("string"))


def _digest(*parts: Column) -> Column:
    return F.sha2(F.concat_ws("\x1f", *parts), 512)


def _name(entity: Column, seed: Column, ending: str) -> Column:
    """The title, and for each name word a word of three syllables in the same script; given names show the gender.

    A name word gets the same syllables with any title and next to any other name. An initial becomes another initial.
    """
    latin, cyrillic, greek = ("bdfgklmnprstvz", "aeiou"), ("бвгдзклмнпрст", "аеиоу"), ("βγδζκλμνπρστ", "αειου")
    words = F.split(entity, " ")

    def part(own: Column, end: Column) -> Column:
        def of(script: tuple[str, str]) -> Column:
            digest = _digest(seed, own)
            syllables = [_pick(letters, _number(digest, k)) for k, letters in enumerate(script * 3)]
            return F.initcap(F.concat(*syllables))

        whole = (F.when(own.rlike(r"\p{IsCyrillic}"), F.concat(of(cyrillic), F.translate(end, "an", "ан")))
                 .when(own.rlike(r"\p{IsGreek}"), F.concat(of(greek), F.translate(end, "an", "αν"))).otherwise(F.concat(of(latin), end)))
        initial = F.concat(F.regexp_extract(own, "^-?", 0), F.left(whole, F.lit(1)), F.regexp_extract(own, r"\.?$", 0))
        return F.when(own.rlike(r"^-?\p{Lu}\.?$"), initial).otherwise(whole)

    def word(own: Column, at: Column) -> Column:
        end = F.when((at == 1) & (F.size(words) > 2), F.lit(ending)).otherwise("")
        parts = F.split(own, r"(?<=\.)(?=.)")
        return F.when(at == 0, own).otherwise(F.array_join(F.transform(parts, lambda own_part: part(own_part, end)), ""))

    return F.array_join(F.transform(words, word), " ")


def surrogate(entity: Column, kind: Column, draw: int, key: str) -> Column:
    """The ``draw``-th surrogate of an entity under a key."""
    seed = F.lit(f"{key}\x1f{draw}")
    digest = _digest(seed, kind, entity)
    local, domain = F.substring_index(entity, "@", 1), F.substring_index(entity, "@", -1)
    email = F.concat(_same_format(local, digest), F.lit("@"), _same_format(F.substring_index(domain, ".", 1), F.reverse(digest)), F.lit(".example"))
    address = F.concat_ws(".", F.lit("10"), *((F.pmod(_number(digest, k), F.lit(254)) + 1).cast("string") for k in range(3)))
    address_v6 = F.concat_ws(":", F.lit("2001:db8"), *(F.substring(digest, 4 * k + 1, 4) for k in range(6)))
    code = F.regexp_extract(entity, r"^(\+\d)?", 0)
    phone = F.concat(code, _same_format(F.substring(entity, F.length(code) + 1, F.length(entity)), digest))
    access_key = F.concat(F.lit("AKIA"), _same_format(F.substring(entity, F.lit(5), F.length(entity)), digest))
    made = (F.when(kind == EMAIL, email).when(kind == ADDRESS, address).when(kind == ADDRESS_V6, address_v6).when(kind == PHONE, phone).when(kind == CARD, _card(entity, digest))
            .when(kind == ACCESS_KEY, access_key).when(kind == WOMAN, _name(entity, seed, "a")).when(kind == MAN, _name(entity, seed, "n"))
            .otherwise(_same_format(entity, digest, entity.rlike("^[0-9a-f]+$"))))
    return made if draw < _DRAWS else F.concat(made, F.lit(str(draw)))


def distinct_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """``entity`` and ``surrogate`` for distinct entities; no surrogate occurs twice or equals an entity."""
    open_ = entities.select("entity", kind_of(F.col("entity")).alias("kind"))
    settled, draw = None, 0
    while settled is None or not open_.isEmpty():
        drawn = staged(open_.select("entity", "kind", surrogate(F.col("entity"), F.col("kind"), draw, key).alias("surrogate")), "draws")
        taken = entities.select(F.col("entity").alias("surrogate"))
        taken = taken if settled is None else taken.union(settled.select("surrogate"))
        first = drawn.groupBy("surrogate").agg(F.min("entity").alias("entity")).join(taken, "surrogate", "left_anti").select("entity", "surrogate")
        first = staged(first, "surrogates")
        settled = first if settled is None else settled.union(first)
        open_ = drawn.join(first, "entity", "left_anti").select("entity", "kind")
        draw += 1
    return settled


def _recurring_names(found: DataFrame) -> DataFrame:
    """The single names of each text's people with their surrogates, as ``fingerprint, entity, surrogate``.

    ``found`` has the same columns, for whole entities.
    """
    people = found.where(F.col("entity").rlike(f"^(?:{PATTERNS[WOMAN]}|{PATTERNS[MAN]})$"))
    words = F.zip_with(F.split("entity", " "), F.split("surrogate", " "), lambda own, other: F.struct(own.alias("entity"), other.alias("surrogate")))
    # The first word is the title; initials don't tell a person apart.
    single = people.select("fingerprint", F.posexplode(words).alias("at", "word")).where("at > 0").select("fingerprint", "word.*")
    return single.where(F.col("entity").rlike(r"^\p{Lu}[\p{L}\p{M}'’-]+$"))


def found_entities(docs: DataFrame, text: str = "text") -> DataFrame:
    """The distinct entities of each text, as ``fingerprint, entity``.

    Texts without an entity are left out last: a condition on the array would run the patterns over every text again.
    """
    whole = F.when(F.col(text).rlike(_HINT), F.regexp_extract_all(F.col(text), F.lit(ENTITY), F.lit(0)))
    found = docs.select(F.xxhash64(text).alias("fingerprint"), F.explode_outer(whole).alias("entity"))
    return found.where("entity is not null").distinct()


def replace_personal_data(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``docs`` with every entity in column ``text`` replaced by its surrogate; all other columns stay.

    The names of a person found by title are also replaced where they recur in the same text without it. The same key
    gives the same surrogates for the same corpus. Null and empty texts and texts without an entity stay as they are,
    and rows that repeat are treated alike.
    """
    pairs = staged(found_entities(docs, text), "entities")
    made = distinct_surrogates(staged(pairs.select("entity").distinct(), "distinct_entities"), key)
    known = staged(pairs.join(made, "entity").select("fingerprint", "entity", "surrogate"), "known_entities")
    names = _recurring_names(known).groupBy("fingerprint", "entity").agg(F.min("surrogate").alias("surrogate"))
    every = known.withColumn("name", F.lit(None).cast("string")).union(
        names.join(known.select("fingerprint", "entity"), ["fingerprint", "entity"], "left_anti").withColumn("name", F.col("entity")))
    changes = every.groupBy("fingerprint").agg(
        F.map_from_entries(F.collect_list(F.struct("entity", "surrogate"))).alias("surrogates"), F.collect_list("name").alias("names"))
    # In descending order, a name comes before its own beginning.
    recurring = F.concat(F.lit(ENTITY + r"|(?<![\p{L}\p{M}])(?=\p{Lu})(?:"), F.array_join(F.sort_array("names", asc=False), "|"), F.lit(r")(?![\p{L}\p{M}])"))
    changes = changes.select("fingerprint", "surrogates", F.when(F.size("names") > 0, recurring).otherwise(ENTITY).alias("pattern"))
    between = F.split(F.col(text), changes["pattern"], -1)
    entities = F.regexp_extract_all(F.col(text), changes["pattern"], F.lit(0))
    renewed = F.array_join(F.zip_with(between, entities, lambda part, entity: F.concat(part, F.coalesce(F.element_at(changes["surrogates"], entity), entity, F.lit("")))), "")
    joined = docs.join(changes, F.xxhash64(docs[text]) == changes["fingerprint"], "left")
    return joined.select(*(F.when(changes["surrogates"].isNotNull(), renewed).otherwise(docs[c]).alias(c) if c == text else docs[c] for c in docs.columns))
