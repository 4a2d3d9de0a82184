"""Personal data replaced by surrogates of the same kind, gender, script and format.

A surrogate is drawn from a keyed hash of what it replaces, so one person, address or
number has one surrogate in every document, whatever its spelling, and nobody without the
key can tell which. All entities of the corpus are checked against each other: where two
would get one surrogate, or a surrogate is itself an entity of the corpus, the draw is
repeated for all but the first. Documents are then rewritten where they lie; only the few
that hold a redrawn entity need the list of redraws.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stage
from .native import unused

#: Given names by script and gender. A name's surrogate comes from its own group.
GIVEN_NAMES = {
    ("latin", "female"): """Anna Maria Elena Laura Julia Sophie Claire Emma Ingrid Carmen Isabel Lucia Petra Monika Sarah Emily Charlotte Camille Nathalie Birgit
        Mary Patricia Jennifer Linda Elizabeth Barbara Susan Jessica Karen Lisa Nancy Betty Margaret Sandra Ashley Kimberly Donna Michelle Carol Amanda Melissa
        Deborah Stephanie Rebecca Sharon Cynthia Kathleen Amy Angela Shirley Brenda Pamela Nicole Samantha Katherine Christine Debra Rachel Carolyn Janet
        Catherine Heather Diane Ruth Julie Olivia Joyce Virginia Victoria Kelly Lauren Christina Joan Evelyn Judith Megan Andrea Cheryl Hannah Jacqueline Martha
        Gloria Teresa Ann Anne Sara Madison Frances Kathryn Janice Jean Abigail Alice Judy Sophia Denise Amber Doris Marilyn Danielle Beverly Theresa Diana
        Brittany Natalie Kayla Alexis Lori Jane Helen Eleanor Lucy Molly Chloe Zoe Fiona Bridget Siobhan Harriet Beatrice Edith Agnes Florence Irene Isabella Mia
        Ava Amelia Ella Sabine Claudia Susanne Ursula Renate Gisela Heike Silke Anja Katja Katrin Kerstin Nadine Stefanie Ulrike Brigitte Christa Hildegard Helga
        Gertrud Elke Martina Angelika Gabriele Karin Lena Lea Johanna Franziska Greta Frieda Heidi Jutta Marie Jeanne Françoise Monique Isabelle Sylvie Martine
        Valérie Véronique Sandrine Céline Amélie Élodie Aurélie Hélène Juliette Manon Margaux Chantal Colette Geneviève Simone Pilar Dolores Ana
        Mercedes Rosario Cristina Marta Beatriz Raquel Silvia Rocío Inés Lucía Sofía Valentina Camila Gabriela Daniela Mariana Fernanda Ximena Guadalupe Yolanda
        Giulia Chiara Francesca Federica Alessandra Paola Giovanna Elisa Ilaria Serena Bianca Caterina Rosa Luisa Joana Catarina Agnieszka Katarzyna Małgorzata
        Magdalena Joanna Ewa Zofia Hanna Astrid Freya Sigrid Solveig Linnea Annika Maja Olga Natalia Tatiana Svetlana Irina Ekaterina Ludmila Oksana
        Fatima Aisha Khadija Leila Layla Zainab Noor Amina Yasmin Priya Anjali Deepika Lakshmi Sunita Pooja Yuki Sakura Akiko Keiko Mei Ayşe Elif Zeynep""",
    ("latin", "male"): """John Peter Thomas Michael David Robert James Hans Jürgen Klaus Wolfgang Pierre François Antoine Carlos Miguel Javier Pablo William Stefan
        Richard Joseph Charles Christopher Daniel Matthew Anthony Mark Donald Steven Andrew Paul Joshua Kenneth Kevin Brian George Timothy Ronald Jason Edward
        Jeffrey Ryan Jacob Gary Nicholas Eric Jonathan Stephen Larry Justin Scott Brandon Benjamin Samuel Gregory Alexander Patrick Frank Raymond Jack Dennis
        Jerry Tyler Aaron Jose Adam Nathan Henry Zachary Douglas Kyle Noah Ethan Jeremy Walter Christian Keith Roger Terry Austin Sean Gerald Carl Harold Dylan
        Arthur Lawrence Jordan Jesse Bryan Billy Bruce Gabriel Joe Logan Alan Juan Albert Willie Elijah Wayne Randy Vincent Mason Roy Ralph Bobby Russell Bradley
        Philip Eugene Simon Oliver Harry Charlie Oscar Leo Hugh Graham Nigel Ian Stuart Colin Derek Trevor Neil Geoffrey Martin Liam Connor Declan Fred Bill Bob
        Jim Tom Mike Dave Steve Tony Chris Ben Sam Dan Matt Tim Greg Jeff Max Felix Lukas Jonas Leon Finn Moritz Florian Sebastian Tobias Andreas Markus Matthias
        Christoph Jens Uwe Heinz Helmut Günther Günter Dieter Horst Manfred Gerhard Rainer Bernd Ulrich Karl Friedrich Heinrich Ludwig Otto Wilhelm Johannes Jan
        Sven Lars Björn Torsten Thorsten Holger Ralf Rolf Werner Jacques Michel Philippe Alain Bernard Marcel Louis Nicolas Julien Olivier Laurent
        Guillaume Mathieu Étienne Benoît Gérard Hervé Luc Rémi Thierry Yves Xavier José Luis Antonio Manuel Francisco Jesús Alejandro Fernando Sergio Jorge
        Alberto Rafael Diego Andrés Álvaro Enrique Ricardo Roberto Eduardo Ramón Raúl Pedro Mario Marco Luca Matteo Giuseppe Giovanni Francesco Alessandro
        Lorenzo Davide Stefano Paolo Pietro Salvatore João Tiago Paulo Piotr Krzysztof Andrzej Tomasz Paweł Jakub Michał Wojciech Marek Erik Anders
        Nils Olaf Magnus Henrik Mikael Johan Gustav Ivan Sergei Dmitri Vladimir Mikhail Nikolai Boris Igor Oleg Yuri Alexei Mohammed Muhammad Ahmed Ali Omar
        Hassan Hussein Ibrahim Khalid Yusuf Mustafa Mehmet Raj Rahul Amit Sanjay Vijay Arjun Ravi Hiroshi Takashi Kenji Wei Ming""",
    ("cyrillic", "female"): """Анна Мария Елена Ольга Татьяна Наталья Ирина Светлана Екатерина Людмила Анастасия Александра Дарья Юлия Ксения Виктория Полина
        Марина Галина Валентина Нина Тамара Оксана Лариса Алина Алла Вероника Маргарита Софья София Варвара Евгения Лидия Раиса Зоя Яна Кристина Диана""",
    ("cyrillic", "male"): """Иван Пётр Сергей Алексей Дмитрий Николай Владимир Михаил Андрей Юрий Александр Максим Евгений Павел Игорь Олег Роман Виктор Константин
        Антон Денис Кирилл Илья Никита Артём Егор Борис Григорий Василий Анатолий Валерий Виталий Вячеслав Станислав Степан Фёдор Георгий Тимур Руслан Петр""",
}
GROUP = {name: group for group, names in GIVEN_NAMES.items() for name in names.split()}
GIVEN = GROUP.keys() | {name.upper() for name in GROUP}
TITLES = set("Mr Mrs Ms Miss Dr Prof Professor Sir Herr Herrn Frau Monsieur Madame Mme Mlle Señor Señora Sr Sra Signor Signora господин госпожа Господин Госпожа".split())
#: Words that follow a name or title in headlines and capitals without being a surname.
NO_SURNAMES = set("""a an and are as at be but by can did do does for from had has he her his how i if in into is it its my no not of on or our she so than that the their then
    they this to up us was we were what when where who why will with you your beach falls city county river island street avenue road university college school
    hospital airport station bridge square valley state und der die das ist war hat mit et est les y el los и в на не он она был была""".split())

#: What made-up surnames are put together from, by script.
SYLLABLES = {
    "latin": "ba be bo da del fa fen gar ha hol ka kel la lin ma mer na nor pa per ra ros sa ster ta tol va ver wa win".split(),
    "cyrillic": "ба бе бо да дел фа га гор ха ка кел ла лин ма мер на нор па пер ра рос са сте та тол ва вер за зин".split(),
}

EMAIL = r"[\w.+-]+@[\w-]+(?:\.[\w-]+)+"
SECRET = r"(?i:token|password|passwd|secret|api[_-]?key)\s*[=:]\s*[\"']?(?P<secret>[\w/+.-]{8,})"
KEY = r"(?<![\w/+-])(?:sk-|ghp_|xox[a-z]-|AKIA)[\w-]{12,}|(?<!\w)[0-9a-f]{32,}(?!\w)"
IP = r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?![\w]|\.\d)"
IP6 = r"(?<![\w:.])(?=[0-9a-fA-F:]*\d)(?:(?:[0-9a-fA-F]{1,4}:){7}[0-9a-fA-F]{1,4}|(?=[0-9a-fA-F:]*::)(?:[0-9a-fA-F]{0,4}:){2,7}[0-9a-fA-F]{0,4})(?![\w:])"
CARD = r"(?<![\w.])\d{4}(?:(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{5})(?!\w)"

#: Lands by the length of their account numbers.
IBAN_LANDS = {
    15: "NO", 16: "BE", 18: "DK|FI|FK|FO|GL|NL|SD", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|MN|XK", 21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 23: "AE|GI|IL|IQ|OM|SO|TL", 24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG", 25: "LY|PT|ST",
    26: "IS|TR", 27: "BI|DJ|FR|GR|IT|MC|MR|SM", 28: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV", 29: "BR|EG|PS|QA|UA",
    30: "JO|KW|MU|YE", 31: "MT|SC", 32: "LC", 33: "RU",
}
EXACT_IBAN = "|".join(rf"(?:{lands})\d{{2}}(?: ?[A-Z0-9]){{{size - 4}}}(?!\w)" for size, lands in IBAN_LANDS.items())
MONTH, DAY, YEAR = r"(?:0?[1-9]|1[0-2])", r"(?:0?[1-9]|[12]\d|3[01])", r"(?:1[5-9]|20)\d\d"
DATE = rf"{YEAR}(?:-{MONTH}-{DAY}|\.{MONTH}\.{DAY})(?![\w@]|[-.]\d)|{DAY}(?:\.{MONTH}\.|-{MONTH}-){YEAR}(?![\w@]|[-.]\d)"
#: Figures that are nobody's: dates with their time, lists of years, and numbers of books.
PUBLIC = rf"(?<![\w.+(-])(?:(?:{DATE})(?:[T ]{{1,2}}\d\d?[:.]\d\d(?![\w@]))?|{YEAR}(?:[ –-]{{1,3}}{YEAR}(?!\w))+(?![ -]{{1,2}}\d)|(?i:ISBN|ISSN)(?:-1[03])?:?\s{{0,2}}\d[\dX -]{{7,16}}(?!\w))"
#: What a number or an account number must not run into.
NEIGHBOUR = rf"{DATE}|{IP}|(?<= ){CARD}(?![ -]\d{{4}}(?!\d))|{EMAIL}|{KEY}"
IBAN = rf"(?<!\w)(?:{EXACT_IBAN}|[A-Z]{{2}}\d{{2}}(?:(?: (?!{NEIGHBOUR}))?[A-Z0-9]{{4}}){{2,7}}(?:(?: (?!{NEIGHBOUR}))?[A-Z0-9]{{1,3}})?(?!\w))"
DIGIT = rf"(?:[ ().-]{{1,2}}(?!{NEIGHBOUR}))?\d"
#: After nine digits, a blank before nine more ends the number, and so does a bracket.
LATER_DIGIT = rf"(?! {{1,2}}\(?\d(?:{DIGIT}){{8}})(?:[ ).-]{{1,2}}(?!{NEIGHBOUR}))?\d"
NUMBER = rf"{CARD}|(?<![\w.])\+?\(?\d(?:{DIGIT}){{8}}(?:{LATER_DIGIT}){{0,10}}(?!\w)"
ENTITY = re.compile(f"(?P<public>{PUBLIC})|{SECRET}|(?P<email>{EMAIL})|(?P<key>{KEY})|(?P<iban>{IBAN})|(?P<ip>{IP}|{IP6})|(?P<number>{NUMBER})")
#: Every match of ENTITY holds one of these.
HINT = re.compile(r"[\d@=:]|sk-|ghp_|xox[a-z]-|AKIA|[a-f]{32}")
WORD = re.compile(r"[^\W\d_]+")
STARTS = GIVEN | TITLES
#: What may follow in a name: an initial or a particle, or else a given name or surname.
BETWEEN = re.compile(r"\.?[ \xa0]{1,2}(?:[^\W\d_]\b(?!['’])|(?:von|van|vom|zu|de|der|den|del|della|di|da|du|dos|la|le|ter|bin|al)(?=[ \xa0]))")
NEXT = re.compile(r"(\.?[ \xa0]{1,2}|-)((?:[^\W\d_]['’])?[^\W\d_]{2,}(?:['’-][^\W\d_]+)*)")



def canonical(kind: str, value: str) -> str:
    """What all spellings of one entity have in common."""
    if kind == "ip":
        return value.casefold()
    return "".join(c for c in value if c.isalnum()).casefold() if kind != "email" else value.casefold()


def find_names(text: str) -> tuple[set[str], set[str]]:
    """Given names and surnames of the persons that a text names in full or by title."""
    given: set[str] = set()
    surnames: set[str] = set()
    for m in WORD.finditer(text):
        if m[0] not in STARTS:
            continue
        names, at = {m[0]} & GIVEN, m.end()
        while True:
            while between := BETWEEN.match(text, at):
                at = between.end()
            follower = NEXT.match(text, at)
            if not follower or not follower[2][0].isupper() or follower[2].casefold() in NO_SURNAMES:
                break
            if follower[1][0] == "." and text[m.start() : at] not in TITLES and text[at - 2 : at - 1].isalpha():
                break  # a full stop, not that of a title or an initial
            first = WORD.match(follower[2])[0]
            if first in GIVEN:
                names.add(first)
                at = follower.start(2) + len(first)
                continue
            given |= names
            surnames.add(follower[2])
            break
        if len(names) > 1 or m[0] in TITLES:
            given |= names
    forms = lambda names: {x for n in names for x in (n, n.upper(), n.title() if n.isupper() else n)}
    return forms(given), forms(surnames)


def find_entities(text: str) -> list[tuple[int, int, str]]:
    """Start, stop and kind of each entity. Given name and surname of a person are entities
    wherever the document has them, once they have stood together."""
    found: list[tuple[int, int, str]] = []
    if HINT.search(text):
        for m in ENTITY.finditer(text):
            kind = "phone" if m.lastgroup == "number" and m[0].startswith("+") else m.lastgroup
            if kind != "public":
                found.append((*m.span(m.lastgroup), kind))
    if not STARTS.isdisjoint(WORD.findall(text)):
        given, surnames = find_names(text)
        if names := sorted(given | surnames, key=len, reverse=True):
            parts = re.finditer(rf"(?<![^\W_])(?:{'|'.join(map(re.escape, names))})(?![^\W_])", text)
            found += [(*m.span(), "given" if m[0] in given else "surname") for m in parts]
    kept, end = [], 0
    for span in sorted(found):
        if span[0] >= end:
            kept.append(span)
            end = span[1]
    return kept


def _draws(key: bytes, *parts: str) -> Iterator[int]:
    """An endless keyed stream of numbers from 0 to 65535."""
    block = 0
    while True:
        digest = blake2b("\0".join((*parts, str(block))).encode("utf-8", "replace"), key=key).digest()
        yield from (digest[k] << 8 | digest[k + 1] for k in range(0, 64, 2))
        block += 1


def draw(kind: str, value: str, key: bytes, attempt: int = 0) -> str:
    """The surrogate of a canonical value, canonical itself. Names and mailboxes grow longer with
    each second attempt, and other kinds after many, so that surrogates never run out."""
    numbers = _draws(key, kind, value, str(attempt))
    pick = lambda choices: choices[next(numbers) % len(choices)]
    longer = attempt // 2
    if kind == "ip" and ":" not in value:
        return ".".join(str(1 + next(numbers) % 254) for _ in range(4))
    if kind == "surname":
        script = "cyrillic" if "Ѐ" <= value[0] <= "ӿ" else "latin"
        return "".join(pick(SYLLABLES[script]) for _ in range(4 + longer)) + ("а" if script == "cyrillic" and value.endswith("а") else "")
    name, at, domain = value.rpartition("@")
    letters = "abcdef" if kind in ("secret", "key", "ip") and re.fullmatch("[0-9a-f:]+", value) else "abcdefghijklmnopqrstuvwxyz"
    changed = name if at else value
    drawn = "".join(pick("0123456789") if c.isdigit() else pick(letters) if c.isalpha() else c for c in changed)
    prefix = {"iban": 2, "phone": 1, "key": 4 if value.startswith("akia") else 0}.get(kind, 0)  # land or maker
    drawn = value[:prefix] + drawn[prefix:]
    if kind == "number" and _luhn(value) == 0:
        drawn = next(d for k in range(10) if _luhn(d := drawn[:-1] + str(k)) == 0)
    if at:
        return f"{drawn}{''.join(pick(letters) for _ in range(longer))}@{draw('domain', domain, key)[:12]}.example.com"
    return drawn + "".join(pick("0123456789") for _ in range(longer - 10))


def _luhn(digits: str) -> int:
    """The check sum of a card number, 0 if it is valid."""
    doubled = (int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits)) if d.isdigit())
    return sum(d - 9 * (d > 9) for d in doubled) % 10


def dress(original: str, surrogate: str, kind: str) -> str:
    """The surrogate in the original's format: its separators, and its upper case."""
    if kind in ("ip", "email"):
        return surrogate.upper() if original.isupper() else surrogate
    if kind == "surname":
        return surrogate.upper() if original.isupper() else surrogate.capitalize()
    drawn = iter(surrogate)
    dressed = "".join((n.upper() if c.isupper() else n) if c.isalnum() and (n := next(drawn, c)) else c for c in original)
    return dressed + "".join(drawn)


@lru_cache(maxsize=10_000)
def given_name(name: str, key: bytes) -> str:
    """Another name of the same script and gender; different names stay different."""
    known = name if name in GROUP else next(n for n in GROUP if n.upper() == name.upper())
    order = sorted((n for n in GROUP if GROUP[n] == GROUP[known]), key=lambda n: blake2b(n.encode(), key=key).digest())
    new = order[(order.index(known) + 1) % len(order)]
    return new.upper() if name.isupper() else new


def rewrite(text: str, key: bytes, attempts: dict[tuple[str, str], int]) -> tuple[str, int]:
    """The text with surrogates, and how many. ``attempts``: redrawn entities."""
    out, end = [], 0
    spans = find_entities(text)
    for start, stop, kind in spans:
        original = text[start:stop]
        value = canonical(kind, original)
        new = given_name(original, key) if kind == "given" else dress(original, draw(kind, value, key, attempts.get((kind, value), 0)), kind)
        out += [text[end:start], new]
        end = stop
    return "".join([*out, text[end:]]), len(spans)


def redraws(entities: DataFrame, key: bytes, rounds: int = 50, drawn: Callable = draw) -> DataFrame:
    """``kind``, ``value`` and ``attempt`` (over 0) of the entities whose first surrogate
    is taken, by another entity's surrogate or by an entity. ``entities``: ``kind``, ``value``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [drawn(k, v, key, a) for k, v, a in zip(*(c.to_pylist() for c in batch.columns), strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(made, pa.string())], names=["kind", "value", "attempt", "surrogate"])

    schema = "kind string, value string, attempt int, surrogate string"
    known = entities.select("kind", "value").distinct()
    state = stage(known.withColumn("attempt", F.lit(0)).mapInArrow(run, schema), "surrogates")
    for _ in range(rounds):
        taken = state.groupBy("kind", "surrogate").agg(F.min("value").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
        real = state.select("kind", F.col("value").alias("surrogate")).join(state.select("kind", "surrogate"), ["kind", "surrogate"], "left_semi")
        clashes = stage(taken.unionByName(real.withColumn("first", F.lit(None).cast("string"))).groupBy("kind", "surrogate").agg(F.min(F.struct(F.col("first").isNotNull(), "first")).getField("first").alias("first")), "surrogate-clashes")
        if clashes.isEmpty():
            return state.where("attempt > 0").select("kind", "value", "attempt")
        met = state.join(clashes.withColumn("clash", F.lit(True)), ["kind", "surrogate"], "left")
        again = F.col("clash").isNotNull() & ~F.col("value").eqNullSafe(F.col("first"))
        state = stage(met.select("kind", "value", (F.col("attempt") + again.cast("int")).alias("attempt")).mapInArrow(run, schema), "surrogates")
    raise ValueError("there are more entities of a kind than surrogates for them")


def replace_personal_data(docs: DataFrame, key: bytes, text: str = "text", replaced: str = "n_replaced", broadcast_rows: int = 10_000) -> DataFrame:
    """``docs`` with surrogates in ``text`` and their number in ``replaced``.

    Finds e-mail and IP addresses, account, card and telephone numbers, secrets, and
    persons named by given name and surname or by title. Null texts stay null; empty texts, texts
    without entities and all other columns stay as they are, but a column named like
    ``replaced`` is replaced. Repeated rows are rewritten alike."""

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = (t.as_py() for t in batch.column(0))
            found = [{(k, canonical(k, t[a:b])) for a, b, k in find_entities(t) if k != "given"} for t in texts]
            rows = [(n, *x) for n, entities in enumerate(found) for x in sorted(entities)]
            columns = [[x[k] for x in rows] for k in range(3)]
            of = batch.column(1).take(pa.array(columns[0], pa.int64()))
            yield pa.RecordBatch.from_arrays([of, *(pa.array(c, pa.string()) for c in columns[1:])], names=["text_key", "kind", "value"])

    text_key = F.xxhash64(text)
    source = docs.where(F.col(text) != "").select(text, text_key.alias("text_key"))
    mentions = stage(source.mapInArrow(listed, "text_key long, kind string, value string"), "entities")
    again = stage(redraws(mentions, key), "redraws")
    base = docs.drop(replaced)
    own, redrawn = unused(docs, "_text_key"), unused(docs, "_redraws")
    column = F.lit(None).cast("array<struct<kind: string, value: string, attempt: int>>")
    if again.isEmpty():
        joined = base.withColumn(redrawn, column)
    else:
        of_text = mentions.distinct().join(again, ["kind", "value"]).groupBy("text_key").agg(F.collect_list(F.struct("kind", "value", "attempt")).alias(redrawn))
        of_text = stage(of_text.withColumnRenamed("text_key", own), "text-redraws")
        few = of_text.count() <= broadcast_rows
        joined = base.withColumn(own, text_key).join(F.broadcast(of_text) if few else of_text, own, "left").drop(own)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place, last = batch.schema.get_field_index(text), batch.num_columns - 1
            texts, counts = [], []
            for value, again in zip(batch.column(place), batch.column(last).to_pylist(), strict=True):
                attempts = {(x["kind"], x["value"]): x["attempt"] for x in again or ()}
                new, n = (None, 0) if value.as_py() is None else rewrite(value.as_py(), key, attempts)
                texts.append(new)
                counts.append(n)
            columns = [*batch.columns[:last], pa.array(counts, pa.int32())]
            columns[place] = pa.array(texts, batch.schema.field(place).type)
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names[:last], replaced])

    columns = [c for c in joined.columns if c != redrawn]
    joined = joined.select(*columns, redrawn)
    return joined.mapInArrow(run, base.withColumn(replaced, F.lit(0)).schema)
