"""Writing systems of titles, and Latin spellings of Cyrillic and Greek text."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Cyrillic letters (Russian, Ukrainian, Belarusian) and their Latin spellings, lower case.
CYRILLIC_TO_LATIN = {
    "а": "a", "б": "b", "в": "v", "г": "g", "ґ": "g", "д": "d", "е": "e", "ё": "e", "є": "ye",
    "ж": "zh", "з": "z", "и": "i", "і": "i", "ї": "yi", "й": "y", "к": "k", "л": "l", "м": "m",
    "н": "n", "о": "o", "п": "p", "р": "r", "с": "s", "т": "t", "у": "u", "ў": "u", "ф": "f",
    "х": "kh", "ц": "ts", "ч": "ch", "ш": "sh", "щ": "shch", "ъ": "", "ы": "y", "ь": "",
    "э": "e", "ю": "yu", "я": "ya",
}

# Greek letters and their Latin spellings, lower case (accents are removed first).
GREEK_TO_LATIN = {
    "α": "a", "β": "v", "γ": "g", "δ": "d", "ε": "e", "ζ": "z", "η": "i", "θ": "th", "ι": "i",
    "κ": "k", "λ": "l", "μ": "m", "ν": "n", "ξ": "x", "ο": "o", "π": "p", "ρ": "r", "σ": "s",
    "ς": "s", "τ": "t", "υ": "y", "φ": "f", "χ": "ch", "ψ": "ps", "ω": "o",
}

# Katakana and their Latin spellings; hiragana lie 96 code points lower.  Voicing marks are dropped first.
KATAKANA_TO_LATIN = {
    "ア": "a", "イ": "i", "ウ": "u", "エ": "e", "オ": "o", "カ": "ka", "キ": "ki", "ク": "ku", "ケ": "ke", "コ": "ko",
    "サ": "sa", "シ": "shi", "ス": "su", "セ": "se", "ソ": "so", "タ": "ta", "チ": "chi", "ツ": "tsu", "テ": "te",
    "ト": "to", "ナ": "na", "ニ": "ni", "ヌ": "nu", "ネ": "ne", "ノ": "no", "ハ": "ha", "ヒ": "hi", "フ": "fu",
    "ヘ": "he", "ホ": "ho", "マ": "ma", "ミ": "mi", "ム": "mu", "メ": "me", "モ": "mo", "ヤ": "ya", "ユ": "yu",
    "ヨ": "yo", "ラ": "ra", "リ": "ri", "ル": "ru", "レ": "re", "ロ": "ro", "ワ": "wa", "ヲ": "o", "ン": "n",
}
HIRAGANA_TO_LATIN = {chr(ord(kana) - 96): latin for kana, latin in KATAKANA_TO_LATIN.items()}

_TABLE = str.maketrans({**CYRILLIC_TO_LATIN, **GREEK_TO_LATIN, **KATAKANA_TO_LATIN, **HIRAGANA_TO_LATIN})
_NON_WORD = re.compile(r"[^0-9a-z]+")


def script_of(col: Column | str) -> Column:
    """The writing system a text is mostly in, tested JVM-side with Unicode classes."""
    c = F.col(col) if isinstance(col, str) else col
    return (F.when(c.rlike(r"\p{IsHiragana}|\p{IsKatakana}|\p{IsHan}"), F.lit("japanese"))
            .when(c.rlike(r"\p{IsCyrillic}"), F.lit("cyrillic"))
            .when(c.rlike(r"\p{IsGreek}"), F.lit("greek"))
            .when(c.rlike(r"\p{IsLatin}"), F.lit("latin"))
            .otherwise(F.lit("other")))


def match_key_one(text: str | None) -> str | None:
    """Lower case, Cyrillic, Greek and kana spelled in Latin, accents and punctuation dropped."""
    if text is None:
        return None
    # spell letters whose marks matter (й, ї) first, then drop remaining marks and spell the
    # letters they were on (accented Greek vowels)
    spelled = unicodedata.normalize("NFC", text.lower()).translate(_TABLE)
    decomposed = unicodedata.normalize("NFKD", spelled)
    bare = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
    spelled = unicodedata.normalize("NFC", bare).translate(_TABLE)
    return _NON_WORD.sub(" ", spelled).strip()


@F.pandas_udf(T.StringType())
def _match_key_batch(texts: pd.Series) -> pd.Series:
    return texts.map(match_key_one, na_action="ignore")


def match_key(col: Column | str) -> Column:
    """Comparable Latin form of a title in any of the supported scripts."""
    c = F.col(col) if isinstance(col, str) else col
    return _match_key_batch(c)


def consonants(word: Column) -> Column:
    """The consonants of a match key's word, so that spellings of one sound agree.

    Spelling a word in another script and back changes vowels and a few
    consonants: ``kh`` stands for h, and ``ts``, c and q for k.
    """
    return F.translate(F.regexp_replace(F.regexp_replace(word, "kh", "h"), "ts", "k"), "cqaeiouy", "kk")
