"""Format-preserving PII pseudonymization using Spark's built-in functions, without a shuffle.

A pseudonym is a keyed permutation of the original value. Equal values therefore get the same pseudonym across
documents and runs, and distinct values never collide, without the need for a lookup table.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erario.functions.columns import let
from erario.llm.columns import unique_column_name, with_column_computed_once
from erario.llm.feistel import FeistelCipher
from erario.llm.pii_formats import KINDS, PiiKind

# Every PII kind contains one of these. Most lines do not, so they skip the full regex search.
_PII_PREFILTER_PATTERN = "[0-9@_]|A[KS]IA"


def with_pseudonyms(
    docs: DataFrame,
    secret: str,
    kinds: Sequence[PiiKind] = KINDS,
    restore: bool = False,
) -> DataFrame:
    """Pseudonymize the PII in ``text`` and add ``pii_kinds``, listing the kind of each replaced value in order.

    Candidates that fail check digit or range validation are left unchanged, as is all other text. Null text stays
    null and has no kinds. ``restore`` reverses the pseudonymization given the same secret. The round trip is exact
    except for non-ASCII letters, month-first dates, and leading zeros in dates and addresses.

    Keys derived from the secret appear as literals in the query plan, so treat plans and event logs as secrets too.
    """
    temp_col = unique_column_name(docs, "pseudonymised")
    rewritten = with_column_computed_once(
        docs,
        temp_col,
        _replace_pii(F.col("text"), FeistelCipher(secret, restore), kinds),
    )
    return rewritten.withColumns(
        {"text": F.col(temp_col)["text"], "pii_kinds": F.col(temp_col)["kinds"]}
    ).drop(temp_col)


def pseudonymise(docs: DataFrame, secret: str) -> DataFrame:
    """Replace the PII in ``text`` with pseudonyms, leaving all other columns unchanged."""
    return with_column_computed_once(
        docs, "text", _replace_pii(F.col("text"), FeistelCipher(secret), KINDS)["text"]
    )


def _replace_pii(
    text: Column, cipher: FeistelCipher, kinds: Sequence[PiiKind]
) -> Column:
    """Return a struct of the rewritten ``text`` and the PII ``kinds`` replaced. Matches never span lines."""
    candidate_pattern = (
        rf"(?<![A-Za-z\d])(?:{'|'.join(f'(?:{kind.pattern})' for kind in kinds)})"
    )

    def build_result(new_text: Column, matched_kinds: Column) -> Column:
        return F.struct(new_text.alias("text"), matched_kinds.alias("kinds"))

    def apply_prefilter(original: Column, rewritten: Column) -> Column:
        return F.when(original.rlike(_PII_PREFILTER_PATTERN), rewritten).otherwise(
            build_result(original, F.array().cast("array<string>"))
        )

    def rewrite_line(line: Column) -> Column:
        def apply_replacements(replacements: Column) -> Column:
            parts = F.zip_with(
                F.split(line, candidate_pattern),
                replacements["text"],
                lambda prefix, value: F.concat_ws("", prefix, value),
            )
            return build_result(
                F.array_join(parts, ""), F.array_compact(replacements["kind"])
            )

        matches = F.regexp_extract_all(line, F.lit(candidate_pattern), 0)
        return apply_prefilter(
            line,
            let(
                F.transform(matches, lambda value: _replacement(value, cipher, kinds)),
                apply_replacements,
            ),
        )

    def join_lines(lines: Column) -> Column:
        return build_result(
            F.array_join(lines["text"], "\n"), F.flatten(lines["kinds"])
        )

    return apply_prefilter(
        text, let(F.transform(F.split(text, "\n"), rewrite_line), join_lines)
    )


def _replacement(
    value: Column, cipher: FeistelCipher, kinds: Sequence[PiiKind]
) -> Column:
    """Return a struct of a candidate's replacement ``text`` and its ``kind``, which is null if validation fails."""

    def build_result(kind: PiiKind, pseudonym: Column) -> Column:
        matched_kind = F.when(pseudonym.isNotNull(), kind.name)
        return F.struct(
            F.coalesce(pseudonym, value).alias("text"), matched_kind.alias("kind")
        )

    replacement = F.when(F.lit(False), None)
    for kind in kinds:
        pseudonym = kind.pseudonym(value, partial(cipher.permute, domain=kind.name))
        replacement = replacement.when(
            value.rlike(rf"^(?:{kind.pattern})\z"),
            let(pseudonym, partial(build_result, kind)),
        )
    return replacement
