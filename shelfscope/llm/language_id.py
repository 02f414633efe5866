"""Language identification by compression.

Each language has a raw-content zstandard dictionary cut from labelled texts. A
text is compressed whole with every dictionary, and the language whose
dictionary makes it smallest wins; case is ignored. A dictionary only helps at the
start of what is compressed, so a long text is compressed in stretches, each with the
dictionary afresh, and their sizes are added up. The margin to the runner-up, as a share of
the smallest size, tells how sure that is; a text with a narrow margin is rejected.

The dictionaries come from a bounded sample of the labelled texts: per language
`pieces` texts, chosen by a hash, with `piece_chars` characters each.
All rows take part in the choice, and every text is classified whole.

Defined results: a text that is NULL or has no letter gets `und`, score 0, and is
rejected; equal sizes go to the language with more labelled texts, then by name;
without labelled rows every text is `und`. Rows with a NULL label or id are never
learned from (a NULL id) or about (a NULL label), but are classified.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.operators.ranking import first_per_group

UNDETERMINED = "und"
LEVEL = 6
PIECES, PIECE_CHARS = 256, 400
STRETCH_BYTES = 32_000
RESULT = "lang_pred string, score double, rejected boolean"


def held_out(doc_id: Column | str) -> Column:
    """True for the quarter of ids that training never sees."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def learn_dictionaries(labelled: DataFrame, text: str = "text", lang: str = "lang", doc_id: str = "doc_id",
                       pieces: int = PIECES, piece_chars: int = PIECE_CHARS) -> dict[str, bytes]:
    """Per language, most frequent first, the content of its dictionary.

    Labels are a small vocabulary; what reaches the driver is at most `pieces` times
    `piece_chars` characters for each.
    """
    usable = labelled.where(F.col(lang).isNotNull() & F.col(doc_id).isNotNull() & F.col(text).rlike(r"\p{L}"))
    counts = {r[0]: r[1] for r in usable.groupBy(lang).count().collect()}
    # From the middle of a text, where fewer titles and notices stand.
    start = F.greatest(F.lit(1), (F.char_length(text) / 2 - piece_chars / 2).cast("int"))
    # Some four times the rows needed are picked by hash first, so that no language's rows come together.
    sizes = F.create_map(*[F.lit(x) for pair in counts.items() for x in pair]) if counts else F.lit(None).cast("map<string,bigint>")
    picked = usable.withColumn("__h", F.xxhash64(text)).where(F.pmod("__h", sizes[F.col(lang)]) < 4 * pieces)
    piece = picked.select(lang, F.col("__h").alias("h"), F.col(text).substr(start, F.lit(piece_chars)).alias("piece"))
    rows = first_per_group(piece, [lang], [F.col("h"), F.col("piece")], pieces).collect()
    by_lang = {name: "\n".join(r["piece"] for r in rows if r[lang] == name).lower().encode() for name in counts}
    return {name: by_lang[name] for name in sorted(counts, key=lambda n: (-counts[n], n))}


def _compressors(dictionaries: dict[str, bytes]) -> dict[str, zstandard.ZstdCompressor]:
    made = {}
    for name, content in dictionaries.items():
        data = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        data.precompute_compress(level=LEVEL)
        made[name] = zstandard.ZstdCompressor(dict_data=data, level=LEVEL, write_content_size=False)
    return made


def classify(text: str | None, compressors: dict[str, zstandard.ZstdCompressor], min_margin: float) -> tuple[str, float, bool]:
    if not compressors or not text or not any(map(str.isalpha, text)):
        return UNDETERMINED, 0.0, True
    raw = text.lower().encode()
    stretches = [raw[i:i + STRETCH_BYTES] for i in range(0, len(raw), STRETCH_BYTES)]
    sizes = {name: sum([len(c.compress(s)) for s in stretches]) for name, c in compressors.items()}
    best, *others = sorted(sizes, key=sizes.get)  # a stable sort: ties stay in order of frequency
    margin = (sizes[others[0]] - sizes[best]) / sizes[others[0]] if others else 1.0
    return best, margin, margin < min_margin


def identify(docs: DataFrame, dictionaries: dict[str, bytes], text: str = "text", min_margin: float = 0.002) -> DataFrame:
    """`docs` with the columns lang_pred, score (the margin, 0 to 1) and rejected,
    which replace columns of the same names."""
    @F.pandas_udf(RESULT)
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        compressors = _compressors(dictionaries)
        for texts in batches:
            yield pd.DataFrame([classify(t, compressors, min_margin) for t in texts], columns=["lang_pred", "score", "rejected"])

    predicted = docs.withColumn("__language", predict(text))
    names = ["lang_pred", "score", "rejected"]
    return reduce(lambda df, n: df.withColumn(n, F.col("__language")[n]), names, predicted).drop("__language")
