"""Deobfuscate words like "1d10t", "i d i o t", "id iot", "idiooot" and "id*ot" by Viterbi decoding.

Obfuscation is modelled as a noisy channel. Each character can be kept, deleted (a repeat or a
separator) or replaced by a lookalike letter, each at a cost. The decoder minimizes the sum of these
edit costs and the character model's cost for the resulting words. Costs are in nats.
"""

import unicodedata
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from watchfloor.llm.arrays import (
    TokenizedTexts,
    lengths_to_bounds,
    row_indices,
    concat_ranges,
    split_words,
    is_run_start,
)
from watchfloor.llm.toxicity.character_model import (
    BOUNDARY,
    WORD_START,
    CharacterModel,
    advance,
    to_code_points,
    encode_symbols,
)

# Leetspeak digits and symbols, mapped to the letters they can represent.
LOOKALIKES = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "il",
    "$": "s",
    "(": "c",
    "+": "t",
    "@": "a",
    "|": "il",
}

# Greek and Cyrillic letters, mapped to the Latin letters they resemble in lower or upper case.
HOMOGLYPHS = {
    "α": "a",
    "β": "b",
    "ε": "e",
    "η": "hn",
    "ι": "i",
    "κ": "k",
    "μ": "mu",
    "ν": "nv",
    "ο": "o",
    "ρ": "p",
    "τ": "t",
    "υ": "uy",
    "χ": "x",
    "а": "a",
    "в": "b",
    "е": "e",
    "к": "k",
    "м": "m",
    "н": "h",
    "о": "o",
    "р": "p",
    "с": "c",
    "т": "t",
    "у": "y",
    "х": "x",
    "ѕ": "s",
    "і": "i",
    "ј": "j",
}

# Between two letters, the mask character can represent any vowel.
MASK, VOWELS = "*", "aeiou"

_LOOKALIKE_COST = 1.5
# A symbol at the end of a word is much more likely to be punctuation.
_TRAILING_LOOKALIKE_COST = 3.0
_SPACER_COST = 0.5
# Merging longer fragments is expensive because the space between them is nearly always intended.
_SPLIT_COST = 7.0
_DOUBLING_COST = 4.0
_STRETCH_COST = 0.3
# Cost of keeping a digit or symbol inside a word, since the character model only scores letters.
_LITERAL_COST = 3.0

_EPSILON = -1
_LINE_FEED = ord("\n")
# Marks the space between two fragments in a lattice. It never occurs inside a word.
_SPLIT_MARKER = "\t"
# Longer tokens are not real words and are decoded in consecutive segments of this length.
_MAX_LATTICE_LENGTH = 512
_CHARACTERS_PER_PASS = 200_000

# Full-width, circled and mathematical letters all lie above this code point.
_FIRST_STYLED_CODE_POINT = 0x2100

_SUBSTITUTIONS = LOOKALIKES | HOMOGLYPHS | {MASK: VOWELS}
# One row per code point, plus an empty final row shared by all higher code points.
_SUBSTITUTION_TABLE = np.zeros(
    (ord(max(_SUBSTITUTIONS)) + 2, len(VOWELS)), dtype=np.int32
)
for _sign, _letters in _SUBSTITUTIONS.items():
    _SUBSTITUTION_TABLE[ord(_sign), : len(_letters)] = [
        ord(letter) for letter in _letters
    ]


def restore(texts: pa.Array, model: CharacterModel) -> pa.Array:
    """Lowercase non-null texts, normalize whitespace and restore their most likely spelling.

    Words are first decoded independently. Adjacent words that then look like fragments are decoded
    again as a single lattice, in which the spaces between them can be deleted.
    """
    words = _join_spaced_letters(split_words(pc.utf8_lower(texts)))
    decoded_words = _deobfuscate_words(words.vocabulary, model)
    words = _merge_word_runs(
        words,
        model.may_continue(words._replace(vocabulary=decoded_words)),
        _SPLIT_MARKER,
    )
    decoded_runs = pc.replace_substring(
        _deobfuscate_words(words.vocabulary[len(decoded_words) :], model),
        _SPLIT_MARKER,
        " ",
    )
    return words._replace(
        vocabulary=pa.concat_arrays([decoded_words, decoded_runs])
    ).texts()


def _deobfuscate_words(vocabulary: pa.Array, model: CharacterModel) -> pa.Array:
    characters, bounds = to_code_points(vocabulary)
    characters = _normalize_styled_characters(characters)
    num_segments = -(-np.diff(bounds) // _MAX_LATTICE_LENGTH)
    offsets = np.append(
        np.repeat(bounds[:-1], num_segments)
        + concat_ranges(0, num_segments) * _MAX_LATTICE_LENGTH,
        bounds[-1],
    )
    batch_starts = np.flatnonzero(is_run_start(offsets[:-1] // _CHARACTERS_PER_PASS))
    lines = "".join(
        _decode_words(
            characters[offsets[start] : offsets[end]],
            offsets[start : end + 1] - offsets[start],
            model,
        )
        for start, end in pairwise([*batch_starts, len(offsets) - 1])
    )
    return pa.array(lines.split("\n")[:-1], pa.string())


def _normalize_styled_characters(characters: np.ndarray) -> np.ndarray:
    """Normalize styled Unicode variants of ASCII letters and digits to lowercase ASCII."""

    def normalize(code_point: int) -> int:
        form = unicodedata.normalize("NFKC", chr(code_point)).lower()
        return (
            ord(form)
            if len(form) == 1 and form.isascii() and form.isalnum()
            else code_point
        )

    positions = np.flatnonzero(characters > _FIRST_STYLED_CODE_POINT)
    code_points, inverse = np.unique(characters[positions], return_inverse=True)
    characters = characters.copy()
    characters[positions] = np.fromiter(map(normalize, code_points), characters.dtype)[
        inverse
    ]
    return characters


def _decode_words(
    characters: np.ndarray, bounds: np.ndarray, model: CharacterModel
) -> str:
    """Decode a batch of words, skipping the search for those whose lattice has a single path."""
    candidates, costs = build_lattice(characters, bounds)
    cum_ambiguous = lengths_to_bounds(np.isfinite(costs[:, 1:]).any(axis=1))
    ambiguous_words = np.flatnonzero(np.diff(cum_ambiguous[bounds]))
    decoded = _viterbi(
        candidates, costs, bounds[ambiguous_words], bounds[ambiguous_words + 1], model
    )
    return decoded[decoded != _EPSILON].tobytes().decode("utf-32-le")


def _is_single_character(tokens: pa.Array) -> np.ndarray:
    return np.asarray(pc.match_substring_regex(tokens, r"^\pP?.\pP*$"))


def _join_spaced_letters(words: TokenizedTexts) -> TokenizedTexts:
    """Merge runs of three or more single-character tokens into one token, keeping the spaces."""
    is_single = _is_single_character(words.vocabulary)[words.ids]
    return _merge_word_runs(words, is_single & np.roll(is_single, 1), " ")


def _merge_word_runs(
    words: TokenizedTexts, is_continuation: np.ndarray, separator: str
) -> TokenizedTexts:
    """Merge words with their continuations in the same text, except pairs of single characters."""
    starts = np.flatnonzero(~is_continuation | is_run_start(row_indices(words.bounds)))
    lengths = np.diff(starts, append=len(is_continuation))
    starts, lengths = starts[lengths > 1], lengths[lengths > 1]
    first_is_single, second_is_single = (
        _is_single_character(words.vocabulary.take(words.ids[starts + n]))
        for n in (0, 1)
    )
    should_merge = (lengths > 2) | ~(first_is_single & second_is_single)
    starts, lengths = starts[should_merge], lengths[should_merge]

    positions = concat_ranges(starts, lengths)
    fragments = words.vocabulary.take(words.ids[positions])
    merged = pc.binary_join(
        pa.LargeListArray.from_arrays(lengths_to_bounds(lengths), fragments), separator
    )
    ids = words.ids.copy()
    keep_mask = np.ones(len(words.ids), dtype=bool)
    keep_mask[positions] = False
    keep_mask[starts] = True
    ids[starts] = len(words.vocabulary) + np.arange(len(starts))
    vocabulary = pa.concat_arrays([words.vocabulary, merged])
    return TokenizedTexts(
        vocabulary, ids[keep_mask], lengths_to_bounds(keep_mask)[words.bounds]
    )


def build_lattice(
    characters: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return seven candidates per character and their costs, which are infinite if disallowed.

    The candidates are the character itself, a deletion and five lookalike substitutions. Words
    with no letters are left unchanged, and words with no letters in a-z keep their script.
    """
    is_letter = encode_symbols(characters) != BOUNDARY
    is_digit = (characters >= ord("0")) & (characters <= ord("9"))
    word_idx = row_indices(bounds)
    cum_letters = lengths_to_bounds(is_letter)
    cum_alnum = lengths_to_bounds(is_letter | is_digit)
    in_word = (np.diff(cum_letters[bounds]) > 0)[word_idx] & (characters != _LINE_FEED)
    is_trailing = cum_alnum[bounds[1:]][word_idx] == cum_alnum[:-1]
    is_spacer = ~is_letter & ~is_digit & ~is_trailing & ~is_run_start(word_idx)
    equals_previous = ~is_run_start(characters)
    is_elongated = np.roll(equals_previous, 1) | np.roll(equals_previous, -1)

    lookalikes = _SUBSTITUTION_TABLE[
        np.minimum(characters, len(_SUBSTITUTION_TABLE) - 1)
    ]
    cum_latin = lengths_to_bounds(is_letter & (characters <= ord("z")))
    in_non_latin_word = is_letter & (np.diff(cum_latin[bounds]) == 0)[word_idx]
    is_literal_asterisk = (characters == ord(MASK)) & ~(
        np.roll(is_letter, 1) & np.roll(is_letter, -1)
    )
    is_lookalike = (lookalikes[:, 0] > 0) & ~in_non_latin_word & ~is_literal_asterisk
    costs = np.full(
        (len(characters), 2 + lookalikes.shape[1]), np.inf, dtype=np.float32
    )
    costs[:, 0] = _LITERAL_COST * (is_lookalike & ~is_trailing)
    is_repeat = equals_previous & (is_letter | is_lookalike) & ~is_trailing
    costs[is_spacer, 1] = _SPACER_COST + costs[is_spacer, 0]
    costs[characters == ord(_SPLIT_MARKER), 1] = _SPLIT_COST
    costs[is_repeat, 1] = np.where(
        is_elongated[is_repeat], _STRETCH_COST, _DOUBLING_COST
    )
    substitution_costs = np.where(
        is_trailing[is_lookalike], _TRAILING_LOOKALIKE_COST, _LOOKALIKE_COST
    )
    costs[is_lookalike, 2:] = np.where(
        lookalikes[is_lookalike] > 0, substitution_costs[:, None], np.inf
    )
    costs[~in_word, 1:] = np.inf
    return (
        np.column_stack([characters, np.full_like(characters, _EPSILON), lookalikes]),
        costs,
    )


def _viterbi(
    candidates: np.ndarray,
    costs: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    model: CharacterModel,
) -> np.ndarray:
    """Run Viterbi decoding on all ranges in lockstep, leaving other characters unchanged.

    Each state is a (range, model context) pair and keeps only its lowest-cost path.
    """
    lattice_idx, context = np.arange(len(starts)), np.full(len(starts), WORD_START)
    path_cost, backpointer = np.zeros(len(starts)), lattice_idx
    trellis = []
    while len(lattice_idx):
        pos = starts[lattice_idx] + len(trellis)
        state, candidate_idx = np.nonzero(np.isfinite(costs[pos]))
        pos, lattice_idx, context = pos[state], lattice_idx[state], context[state]
        candidate = candidates[pos, candidate_idx]
        path_cost = path_cost[state] + costs[pos, candidate_idx]
        emitting = np.flatnonzero(candidate != _EPSILON)
        grams, context[emitting] = advance(
            context[emitting], encode_symbols(candidate[emitting])
        )
        path_cost[emitting] += model.cost(grams)

        is_last = pos + 1 == ends[lattice_idx]
        context[is_last] = WORD_START
        order = np.lexsort((path_cost, context, lattice_idx))
        best = order[is_run_start(lattice_idx[order]) | is_run_start(context[order])]
        trellis.append(
            (pos[best], candidate[best], backpointer[state[best]], is_last[best])
        )
        backpointer = np.flatnonzero(~is_last[best])
        lattice_idx, context, path_cost = (
            values[best[backpointer]] for values in (lattice_idx, context, path_cost)
        )

    decoded = candidates[:, 0].copy()
    on_path = np.empty(0, dtype=np.int64)
    for pos, candidate, previous, is_last in reversed(trellis):
        on_path = np.concatenate([on_path, np.flatnonzero(is_last)])
        decoded[pos[on_path]] = candidate[on_path]
        on_path = previous[on_path]
    return decoded
