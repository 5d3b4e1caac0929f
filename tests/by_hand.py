"""Naive Python reference implementations of the text rules, used to verify the Spark versions."""

import re
from collections import Counter


def words(text: str) -> list[str]:
    return [
        word.lower() for word in re.findall(r"(?:[^\W_]|')+", text.replace("’", "'"))
    ]


def tokenize_caller_lines(transcript: str | None) -> list[list[str]]:
    lines = []
    for line in (transcript or "").split("\n"):
        line = line.lstrip(" \t")
        if line[:9].lower() == "customer:":
            lines.append(words(line[9:]))
        elif line[:6].lower() != "agent:":
            lines.append(words(line))
    return lines


def count_cues(transcript: str | None, lexicon: dict[str, str]) -> tuple[int, int]:
    counts = Counter()
    for line in tokenize_caller_lines(transcript):
        for index, word in enumerate(line):
            if lexicon.get(word) in ("positive", "negative"):
                negated = any(
                    lexicon.get(w) == "negator" for w in line[max(index - 3, 0) : index]
                )
                counts[(lexicon[word] == "positive") != negated] += 1
    return counts[True], counts[False]


def category(transcript: str | None, cues: dict[str, list[str]]) -> str | None:
    ngram_counts = Counter(
        " ".join(line[start : start + length])
        for line in tokenize_caller_lines(transcript)
        for length in (1, 2)
        for start in range(len(line) - length + 1)
    )
    scores = {
        label: sum(ngram_counts[cue] for cue in phrases)
        for label, phrases in cues.items()
    }
    best_label = max(scores, key=scores.get)
    return best_label if scores[best_label] else None


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, start=1):
        diagonal, row[0] = row[0], i
        for j, b in enumerate(right, start=1):
            diagonal, row[j] = row[j], min(
                row[j] + 1, row[j - 1] + 1, diagonal + (a != b)
            )
    return row[-1]


def product(transcript: str | None, product_names: list[str], max_edits: int) -> tuple:
    """Return the best mention's name and edit distance, comparing every n-gram with every name."""
    mentions = []
    for line_no, line in enumerate(tokenize_caller_lines(transcript)):
        for name in filter(words, product_names):
            n_words = len(words(name))
            for start in range(len(line) - n_words + 1):
                distance = edit_distance(
                    " ".join(line[start : start + n_words]), " ".join(words(name))
                )
                if distance <= max_edits:
                    mentions.append((line_no, start, -n_words, distance, name))
    return (min(mentions)[4], min(mentions)[3]) if mentions else (None, None)


def content_words(transcript: str | None, excluded: set[str]) -> set[str]:
    caller_words = {word for line in tokenize_caller_lines(transcript) for word in line}
    return {
        w
        for w in caller_words - excluded
        if len(w) >= 3 and not any(map(str.isnumeric, w))
    }


def reference_expand_cues(
    transcripts: list, cues: dict[str, list[str]], excluded: set[str]
) -> list[tuple]:
    cues, added_cues = {label: list(phrases) for label, phrases in cues.items()}, []
    for iteration in (1, 2, 3):
        label_counts, total_counts = Counter(), Counter()
        known_words = excluded.union(*cues.values())
        for transcript in transcripts:
            if label := category(transcript, cues):
                new_words = content_words(transcript, known_words)
                label_counts.update((label, word) for word in new_words)
                total_counts.update(new_words)
        for label, phrases in cues.items():
            candidates = sorted(
                (-count, word)
                for (word_label, word), count in label_counts.items()
                if word_label == label
                and count >= 5
                and 5 * count >= 4 * total_counts[word]
            )
            for neg_count, word in candidates[:5]:
                phrases.append(word)
                added_cues.append(
                    (word, label, iteration, -neg_count, total_counts[word])
                )
    return added_cues
