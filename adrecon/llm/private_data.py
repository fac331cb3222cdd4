"""Personal data replaced by surrogates that look like it.

Every entity found gets a replacement made from a keyed hash of the entity, so
it is the same wherever the entity occurs, in the entity's own format: an
address stays an address with its number of characters, a name keeps its
gender and script.  Replacements of all entities are then compared with each
other and with the entities themselves; those that clash are made anew, so
different people stay different people.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adrecon.llm.tables import written
from adrecon.session import materialize

#: Titles that tell a name, those of women first.
_WOMEN = "Mrs|Ms|Miss|Sra|Señora|Mme|Madame|Mlle|Mademoiselle|Frau|г-жа"
_TITLE = rf"(?:{_WOMEN}|Mr|Dr|Dra|Prof|Professor|Sr|Señor|Monsieur|Herr|г-н)"
# Groups that repeat without an upper bound are possessive: others recurse with each repetition, and a long text would exhaust the stack.
_TITLES = rf"(?:{_TITLE}\.? )++"
_PARTICLE = r"(?:van|von|der|den|de|del|della|di|da|dos|du|la|le|el|al|bin|ibn|zu|ten|ter) "
#: A word of a name, as in McDonald, O'Brien and Smith-Jones, after any particles and initials.
_NAME_WORD = rf"(?:{_PARTICLE}|\p{{Lu}}\.? |\p{{Lu}}\.(?=\p{{Lu}}))*+(?!{_TITLE}\b)\p{{Lu}}(?:[\p{{L}}\p{{M}}]|-(?=\p{{L}})|['’](?=\p{{Lu}}))++"

#: What each kind of entity looks like.  Earlier kinds win where two begin at the same place.
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]{1,64}@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+){0,126}\.[A-Za-z]{2,}",
    "secret": r"\b(?=[0-9A-Za-z]*\d)(?=[0-9A-Za-z]*[A-Za-z])(?:[0-9a-f]{32,64}|[0-9A-F]{32,64}|AKIA[0-9A-Z]{16}|gh[pousr]_[0-9A-Za-z]{36})\b",
    "iban": r"\b[A-Z]{2}\d{2}(?: ?[0-9A-Z]{4}){3,7}(?: ?[0-9A-Z]{1,3})?\b",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d]|\.\d)",
    "card": r"(?<![\d-])\d{4}(?:[ -]?\d{4}){2}[ -]?\d{3,4}(?![\d-])",
    "phone": r"(?<![\w.])(?:\+\d{1,3}[ .-]?\(?\d{1,4}\)?(?:[ .-]?\d{2,4}){2,4}|\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}[.-]\d{3}[.-]\d{4})(?![\d])",
    "ssn": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "name": rf"(?<![\p{{L}}\p{{N}}]){_TITLES}{_NAME_WORD}(?: {_NAME_WORD})*+",
}

#: How a woman's name begins.  A name counts with its title, which the surrogate keeps.
_FEMALE = rf"^(?:{_TITLE}\.? ){{0,9}}(?:{_WOMEN})\.? "

#: First names for surrogates by gender and script.
FIRST_NAMES = {
    ("f", "latin"): ["Ada", "Clara", "Elena", "Greta", "Ines", "Julia", "Laura", "Marta", "Nora", "Paula", "Rosa", "Vera"],
    ("m", "latin"): ["Adam", "Bruno", "David", "Emil", "Felix", "Hugo", "Leon", "Mario", "Oscar", "Paul", "Simon", "Viktor"],
    ("f", "cyrillic"): ["Анна", "Вера", "Дарья", "Елена", "Ирина", "Мария", "Ольга", "Софья"],
    ("m", "cyrillic"): ["Антон", "Борис", "Виктор", "Иван", "Максим", "Олег", "Павел", "Сергей"],
}

#: Syllables of surrogate family names by script.
SYLLABLES = {
    "latin": ["ba", "cor", "del", "fan", "gor", "hel", "kas", "lin", "mar", "nov", "per", "ros", "sal", "tor", "ven", "wil"],
    "cyrillic": ["ба", "вол", "гор", "дан", "зар", "кор", "лев", "мар", "нов", "пет", "рос", "сав", "тар", "фед", "чер", "юр"],
}

_ANY = "|".join(f"(?:{p})" for p in PATTERNS.values())
#: Texts without any of these can't hold an entity, which spares them the full pattern.
_HINT = r"[@]|\d[\d. ()-]{5}|[0-9A-Za-z_]{20}|" + rf"(?<![\p{{L}}\p{{N}}]){_TITLE}\.? \p{{L}}"


def _pick(options: list[str], draw: Column) -> Column:
    return F.element_at(F.array(*[F.lit(o) for o in options]), (draw % len(options) + 1).cast("int"))


def _draw(seed: Column, number) -> Column:
    """A non-negative integer from the keyed seed, another for each number."""
    return F.pmod(F.xxhash64(seed, F.lit(number) if isinstance(number, int) else number), F.lit(2**31))


def _card_check_digit(start: Column) -> Column:
    """The last digit that makes a card number valid (Luhn): from the right, every other digit counts twice."""
    digits = F.split(F.reverse(F.regexp_replace(start, r"\D", "")), "")
    twice = lambda d: d * 2 - F.when(d > 4, 9).otherwise(0)
    weighed = F.transform(digits, lambda c, i: F.when(i % 2 == 0, twice(c.cast("int"))).otherwise(c.cast("int")))
    return F.pmod(-F.aggregate(weighed, F.lit(0), lambda total, d: total + d), F.lit(10)).cast("string")


def _iban_check_digits(country: Column, account: Column) -> Column:
    """The two digits after the country code: the whole, read as one number with A as 10, must leave 1 when divided by 97."""
    characters = F.split(F.concat(F.regexp_replace(account, " ", ""), country, F.lit("00")), "")
    value = lambda c: F.when(c.rlike(r"^\d$"), c.cast("int")).otherwise(F.ascii(c) - 55)
    rest = F.aggregate(characters, F.lit(0), lambda total, c: (total * F.when(c.rlike(r"^\d$"), 10).otherwise(100) + value(c)) % 97)
    return F.lpad((98 - rest).cast("string"), 2, "0")


def surrogate(entity: Column, key: str, attempt: Column) -> Column:
    """The entity's replacement: same kind, length and punctuation, other characters.

    Card and bank account numbers have valid check digits and keep the card's
    first digit and the account's country.
    A family name gets the same replacement with and without a first name
    before it.  Every eighth attempt adds a character, so that formats with few
    possible values don't run out of them.
    """
    kind = _kind(entity)
    seed = F.sha2(F.concat_ws("|", F.lit(key), kind, attempt.cast("string"), F.lower(entity)), 256)

    def other(c: Column, i: Column) -> Column:
        draw = _draw(seed, i)
        # A leading digit isn't 0, and hexadecimal secrets stay hexadecimal.
        letters = F.when(kind == "secret", 6).otherwise(26)
        letter = F.substring(F.lit("abcdefghijklmnopqrstuvwxyz"), (draw % letters + 1).cast("int"), F.lit(1))
        return F.when(c.rlike(r"^\d$"), F.when(i == 0, draw % 9 + 1).otherwise(draw % 10).cast("string")) \
            .when(c.rlike(r"^\p{Lu}$"), F.upper(letter)).when(c.rlike(r"^\p{L}$"), letter).otherwise(c)

    def added(alphabet: str) -> Column:
        return F.substring(F.translate(seed, "0123456789abcdef", alphabet), F.lit(1), F.floor(attempt / 8).cast("int"))

    same_format = F.array_join(F.transform(F.split(entity, ""), other), "")
    # The top-level domain stays, and so does a phone number's country code.
    domain_end = F.regexp_extract(entity, r"\.[A-Za-z]{2,}$", 0)
    email = F.concat(added("abcdefghijklmnop"), F.left(same_format, F.length(entity) - F.length(domain_end)), domain_end)
    country = F.regexp_extract(entity, r"^\+\d{1,3}(?=\D)", 0)
    phone = F.concat(country, F.right(same_format, F.length(entity) - F.length(country)), added("0123456789012345"))
    card = F.concat(F.left(entity, F.lit(1)), F.substring(same_format, F.lit(2), F.length(entity) - 2))
    card = F.concat(card, _card_check_digit(card))
    bank, account = F.left(entity, F.lit(2)), F.substring(same_format, F.lit(5), F.length(entity))
    iban = F.concat(bank, _iban_check_digits(bank, account), account)
    octets = F.concat_ws(".", *[(_draw(seed, n) % (223 if n == 0 else 254) + 1).cast("string") for n in range(4)])

    title = F.regexp_extract(entity, f"^{_TITLES}", 0)
    has_first = F.contains(F.regexp_replace(entity, rf"^{_TITLES}|\b{_PARTICLE}", ""), F.lit(" "))
    # Only the first name changes with the attempt where there is one, and later attempts join more of them.
    family = F.sha2(F.concat_ws("|", F.lit(key), F.lit("family"), F.when(has_first, 0).otherwise(attempt).cast("string"),
                                F.lower(F.regexp_extract(entity, r"\S+$", 0))), 256)
    by_script = []
    for script, alphabet in (("cyrillic", "абвгдежиклмнопрс"), ("latin", "abcdefghijklmnop")):
        firsts = [F.when(entity.rlike(_FEMALE), _pick(FIRST_NAMES["f", script], _draw(seed, n)))
                  .otherwise(_pick(FIRST_NAMES["m", script], _draw(seed, n))) for n in range(4)]
        first = F.concat(F.array_join(F.slice(F.array(*firsts), F.lit(1), F.least(attempt + 1, F.lit(4))), "-"), added(alphabet))
        last = F.initcap(F.concat(*[_pick(SYLLABLES[script], _draw(family, n)) for n in range(1, 6)],
                                  F.when(has_first, "").otherwise(added(alphabet))))
        by_script.append(F.concat(title, F.when(has_first, F.concat(first, F.lit(" "))).otherwise(""), last))
    name = F.when(entity.rlike(r"\p{IsCyrillic}"), by_script[0]).otherwise(by_script[1])
    return F.when(kind == "email", email).when(kind == "phone", phone).when(kind == "ip", octets) \
        .when(kind == "card", card).when(kind == "iban", iban).when(kind == "name", name).otherwise(same_format)


def _kind(entity: Column) -> Column:
    found = F.lit("name")
    for kind, pattern in reversed([(k, p) for k, p in PATTERNS.items() if k != "name"]):
        found = F.when(entity.rlike(f"^(?:{pattern})$"), kind).otherwise(found)
    return found


def replace_private_data(docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: the id, ``text`` with surrogates, and ``replaced``, how many entities it had.

    ``key`` is the secret that surrogates depend on; the same key gives the
    same surrogates.  People named with a title are replaced where the text names
    them without it, too.  A null text stays null with 0 replaced.  Ids may repeat
    or be null.  The entities themselves aren't in the result.
    """
    spark = docs.sparkSession
    text = F.col("text")
    none = F.array().cast("array<string>")
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = rows.withColumn("found", F.when(text.rlike(_HINT), F.regexp_extract_all("text", F.lit(_ANY), F.lit(0)))
                           .otherwise(none))

    entities = rows.select(F.explode("found").alias("entity")).distinct().withColumn("attempt", F.lit(0))
    moved = _distinct_surrogates(materialize(spark, entities, "entities"), key)
    if moved is not None:
        rows = _with_attempts(rows, moved)
    else:
        rows = rows.withColumn("attempts", F.lit(None).cast("map<string,int>"))

    attempt = lambda e: F.coalesce(F.col("attempts")[e], F.lit(0))
    rows = rows.withColumn("made", F.transform("found", lambda e: surrogate(e, key, attempt(e))))
    rows = rows.withColumn("mentions", _untitled_mentions(F.col("found"), F.col("made")))
    named = F.size("mentions") > 0
    mention = F.concat(F.lit(r"(?<![\p{L}\p{N}])(?:\Q"), F.array_join(F.col("mentions.name"), r"\E|\Q"), F.lit(r"\E)(?![\p{L}\p{N}])"))
    rows = rows.withColumn("mention", F.when(named, mention)).withColumn("between", F.when(F.size("found") > 0, F.split("text", _ANY, -1)))
    # Names without their titles are looked for only between the entities, so that no surrogate is replaced again.
    again = F.when(named, F.transform("between", lambda b: F.regexp_extract_all(b, F.col("mention"), F.lit(0))))
    rows = rows.withColumn("again", again)
    by_name = lambda m: F.element_at(F.col("mentions.other"), F.array_position(F.col("mentions.name"), m).cast("int"))
    joined = lambda texts, others: F.array_join(F.zip_with(texts, others, lambda t, o: F.concat(t, F.coalesce(o, F.lit("")))), "")
    between = F.when(named, F.zip_with("between", "again", lambda b, found: joined(
        F.split(b, F.col("mention"), F.lit(-1)), F.transform(found, by_name)))).otherwise(F.col("between"))
    replaced = joined(between, F.col("made"))
    n = F.coalesce(F.size("found"), F.lit(0)) + F.when(named, F.size(F.flatten("again"))).otherwise(0)
    return rows.select(F.col("id").alias(id_col), F.when(n > 0, replaced).otherwise(text).alias("text"),
                       F.greatest(n, F.lit(0)).alias("replaced"))


def _untitled_mentions(found: Column, made: Column) -> Column:
    """How a text may name its titled people without the title, longest first: ``name``, and ``other`` to put there."""
    def forms(pair: Column) -> Column:
        name, other = (F.regexp_replace(pair[c], f"^{_TITLES}", "") for c in ("entity", "made"))
        first, other_first = F.regexp_extract(name, r"^(.*) \S+$", 1), F.regexp_extract(other, r"^(.*) \S+$", 1)
        form = lambda real, to: F.struct((-F.length(real)).alias("order"), real.alias("name"), to.alias("other"))
        last = lambda c: F.regexp_extract(c, r"\S+$", 0)
        return F.concat(F.array(form(name, other), form(first, other_first), form(last(name), last(other))),
                        F.transform(F.split(first, " "), lambda word: form(word, other_first)))

    people = F.filter(F.arrays_zip(found.alias("entity"), made.alias("made")), lambda p: p["entity"].rlike(f"^{_TITLES}"))
    whole = lambda form: form["name"].rlike(r"^\p{Lu}.*\p{L}{2}") & (form["other"] != "")
    return F.when(F.exists(found, lambda e: e.rlike(f"^{_TITLES}")),
                  F.sort_array(F.array_distinct(F.filter(F.flatten(F.transform(people, forms)), whole))))


def _distinct_surrogates(entities: DataFrame, key: str) -> DataFrame | None:
    """``entity`` and ``attempt`` where the first attempt clashed; None if none did."""
    spark, any_moved = entities.sparkSession, False
    while True:
        made = materialize(spark, entities.withColumn("made", surrogate(F.col("entity"), key, F.col("attempt"))),
                           "surrogates")
        # Of entities with the same surrogate the first keeps it; none keeps one that is itself an entity.
        shared = made.groupBy("made").agg(F.min("entity").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
        real = made.select("made").join(made.select(F.col("entity").alias("made")), "made", "left_semi").distinct()
        clashing = shared.select("made", "first").union(real.select("made", F.lit(None).cast("string"))) \
            .groupBy(F.col("made").alias("clash")).agg(F.min(F.coalesce("first", F.lit(""))).alias("keeper"))
        clashing, n = written(spark, clashing, "clashing-surrogates")
        if n == 0:
            return made.where("attempt > 0").select("entity", "attempt") if any_moved else None
        any_moved = True
        again = F.col("clash").isNotNull() & (F.col("entity") != F.col("keeper"))
        entities = made.join(clashing, made["made"] == clashing["clash"], "left") \
            .select("entity", (F.col("attempt") + again.cast("int")).alias("attempt"))


def _with_attempts(rows: DataFrame, moved: DataFrame) -> DataFrame:
    """Add ``attempts``, the map of a text's entities that needed more than one attempt."""
    spark = rows.sparkSession
    digest = F.xxhash64("text", F.lit("attempts"))
    per_text = rows.select(digest.alias("of_text"), F.explode("found").alias("entity")).distinct().join(moved, "entity") \
        .groupBy("of_text").agg(F.map_from_entries(F.collect_list(F.struct("entity", "attempt"))).alias("attempts"))
    per_text, _ = written(spark, per_text, "attempts")
    return rows.join(per_text, digest == per_text["of_text"], "left").drop("of_text")
