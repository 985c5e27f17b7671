"""Line-first cleaning of documents with Spark's own functions.

Rules for punctuation, navigation and boilerplate judge every line of a text. Lines
that fail are removed, and a document that loses too much of its text this way, has
too few words or repeats itself is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayframe.llm.shared import SPACES

SYMBOLS = r"[#*$%&|<>]"
#: What menus and breadcrumbs put between their entries.
SEPARATORS = r"\s[|»›>•·/]\s"
#: Heading, list and quotation marks before the words of a line.
LEADING_MARKS = r"^(?:\s*(?:#{1,6}|[*>])\s)+(?=.*\p{L})"
#: Phrases of page furniture; they count in short lines only. What prose also says ("a sign in the
#: window", "bake the cookies") counts only where it is worded as an instruction, a link or a notice.
BOILERPLATE = (
    r"(?iu)©|\b(?:all rights reserved|licensed under|(?<!\bin )terms of (?:use|service)|privacy policy|enable javascript|click here"
    r"|(?=sign |log |subscribe)(?<=^\W{0,9}|[.!?:|»›•·/(]\s{0,3}|\b(?:please|or|like and|you must|you need to|you have to)\s)"
    r"(?:sign in|sign up|log in|subscribe)(?=\W*$|\s*[.!?:|»›•·/)]|\s(?:to|with|for|now|here|today|or|via|using|below)\b)"
    r"|subscribe to (?:our|this|the) (?:newsletter|channel|blog|feed|podcast|mailing list)"
    r"|share on(?=\W*$|:|\s(?:facebook|twitter|x|linkedin|whatsapp|pinterest|reddit|tumblr|telegram|social media)\b)"
    r"|cookies? (?:policy|settings|consent|preferences|notice)|use of cookies|(?:site|website|page|service|shop|app) uses (?:\w+ )?cookies"
    r"|(?:accept|reject|allow|manage|enable|disable)(?: all| our| your)? cookies"
    r"|we use (?:\w+ )?cookies (?:and similar|on (?:this|our)|to (?:improve|give|ensure|make sure|personali|analy|provide|enhance|offer|deliver|help|remember))"
    r"|(?<=^\W{0,9}|[|»›•·/]\s{0,3})cookies?(?=\W*$|\s*[|»›•·/])"
    # The same notices and links in German, French and Spanish.
    r"|alle rechte vorbehalten|nutzungsbedingungen|datenschutzerklärung|javascript aktivieren|hier klicken|klicken sie hier|cookie-(?:einstellungen|richtlinie)"
    r"|newsletter abonnieren|tous droits réservés|conditions générales d['’]utilisation|politique de confidentialité|activer javascript|cliquez ici"
    r"|(?:paramètres|gestion|politique) des cookies|abonnez-vous à (?:notre|la) newsletter|todos los derechos reservados|términos (?:y condiciones )?de uso"
    r"|política de (?:privacidad|cookies)|habilit(?:e|ar) javascript|(?:haga|haz) clic aquí|configuración de cookies|suscríbe(?:te|se) a (?:nuestro|nuestra|la) newsletter"
    r")(?![\p{L}\w])"
)
WINDOW = 5


def _count(text: Column, pattern: str) -> Column:
    return F.size(F.split(text, pattern)) - 1


def good_line(line: Column, short_line: int = 120) -> Column:
    """Whether a line passes all rules.

    * punctuation: fewer than one symbol or exclamation mark for three words, without heading and list marks;
    * navigation: fewer than three menu separators;
    * boilerplate: no phrase of page furniture in a line of up to ``short_line`` characters.
    """
    def few_marks(line: Column) -> Column:
        marks = _count(line, r"[#*$%&|<>!]")
        return (marks < 2) | (3 * marks < _count(line, r"\s+") + 1)

    return (
        (few_marks(line) | few_marks(F.regexp_replace(line, LEADING_MARKS, "")))
        & (_count(line, SEPARATORS) < 3)
        & ~((F.length(line) <= short_line) & line.rlike(BOILERPLATE))
    )


def _repeated_words(windows: Column) -> Column:
    """How many words lie in windows that occur twice or more, given the windows' hashes in order."""
    ranked = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def covered(ranked: Column) -> Column:
        n = F.size(ranked)
        same = lambda x, i: (i > 0) & (ranked[F.greatest(i - 1, F.lit(0))]["h"] == x["h"]) | (
            (i < n - 1) & (ranked[F.least(i + 1, n - 1)]["h"] == x["h"])
        )
        places = F.array_sort(F.transform(F.filter(ranked, same), lambda x: x["i"]))
        start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("words"))
        step = lambda acc, i: F.struct(
            (i + WINDOW).alias("end"), (acc["words"] + i + WINDOW - F.greatest(acc["end"], i)).alias("words")
        )
        return F.aggregate(places, start, step, lambda acc: acc["words"])

    # A one-element transform names the sorted array, so that it is sorted once.
    return F.transform(F.array(ranked), covered)[0]


def _judged(docs: DataFrame, text_col: str, carried: list[str], max_lost: float, min_words: int, max_repeated: float) -> DataFrame:
    """The measures and verdict of every row, with its ``carried`` columns in the struct ``row``."""
    text = F.coalesce(docs[text_col], F.lit(""))
    parts = docs.select(
        F.struct(*carried).alias("row"),
        F.array_remove(F.split(text, SPACES + "+"), "").alias("words"),
        F.split(text, "\n").alias("lines"),
        _count(text, SYMBOLS).alias("n_symbols"),
        F.length(text).alias("n_chars"),
    )
    hashed = parts.select(
        "row", "lines", "n_symbols", "n_chars",
        F.size("words").alias("n_words"),
        F.length(F.array_join("words", "")).alias("word_chars"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
        F.filter("lines", lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("worded"),
        F.filter("lines", lambda line: good_line(line)).alias("good"),
    )
    h = F.col("hashes")
    windows = F.when(
        F.col("n_words") >= WINDOW,
        F.transform(F.sequence(F.lit(0), F.col("n_words") - WINDOW), lambda i: F.xxhash64(*(h[i + k] for k in range(WINDOW)))),
    ).otherwise(F.array().cast("array<bigint>"))
    counted = hashed.select(
        "row", "n_words", "word_chars", "n_symbols", "n_chars",
        (F.size("worded") - F.size(F.array_distinct("worded"))).alias("n_dup_lines"),
        windows.alias("windows"),
        (F.size("lines") - F.size("good")).alias("n_removed"),
        F.array_join("good", "\n").alias("cleaned"),
    )
    repeated = F.when(F.size(F.array_distinct("windows")) < F.size("windows"), _repeated_words(F.col("windows"))).otherwise(0)
    measured = counted.select(
        "row", "cleaned",
        *(F.col(c).cast("long").alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines")),
        repeated.cast("long").alias("n_repeat_words"),
        # Removed lines take their line feeds along.
        F.when(F.col("n_removed") == 0, 0.0)
        .otherwise((F.col("n_chars") - F.length("cleaned")) / F.greatest("n_chars", F.lit(1)))
        .alias("lost"),
    )
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    return measured.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("lost") <= max_lost))


def assess(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_lost: float = 0.5, min_words: int = 10, max_repeated: float = 0.2) -> DataFrame:
    """Measures, verdict and cleaned text of every document.

    Columns: ``doc_id``; ``n_words``; ``word_chars`` (characters in words); ``n_symbols``;
    ``n_dup_lines`` (lines with a word that equal an earlier one); ``n_repeat_words``
    (words in five-word windows that occur twice or more); ``base_failed`` (fewer than
    ``min_words`` words, or over ``max_repeated`` of them repeated); ``lost`` (share of the
    characters in removed lines); ``kept``; ``cleaned`` (the text without removed lines).
    A null text counts as empty and is rejected. Repeated rows are judged one by one.
    """
    return _judged(docs, text_col, [id_col], max_lost, min_words, max_repeated).select(
        F.col("row")[id_col].alias("doc_id"),
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "lost", "kept", "cleaned",
    )


def keep_good(docs: DataFrame, text_col: str = "text", max_lost: float = 0.5, min_words: int = 10, max_repeated: float = 0.2) -> DataFrame:
    """The documents that ``assess`` keeps, with all their columns and the cleaned text."""
    judged = _judged(docs, text_col, docs.columns, max_lost, min_words, max_repeated)
    row = F.struct(*(F.col("cleaned" if c == text_col else f"row.`{c}`").alias(c) for c in docs.columns))
    # A filter on ``kept`` would be pushed down as one expression that repeats all steps above many
    # times. Unnesting a list of one row or none keeps the steps apart.
    return judged.select(F.inline(F.when(F.col("kept"), F.array(row))))
