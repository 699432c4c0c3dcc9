"""Plain single-machine versions of the operators, to compare results with."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

SPACE = " \t\n\x0b\x0c\r"


def sha(text: str | bytes) -> str:
    return hashlib.sha256(text.encode("utf-8") if isinstance(text, str) else text).hexdigest()


def lower(text: str) -> str:
    """ASCII capitals in lower case."""
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def exact_copies(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return {(d, min(ids), len(ids), d == min(ids), sha(t)) for t, ids in groups.items() for d in ids}


def recurring_lines(rows, min_chars=40, min_docs=5):
    holders = defaultdict(set)
    key = lambda line: lower(line.strip(SPACE))
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc_id)
    out = set()
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if not (len(key(x)) >= min_chars and len(holders[key(x)]) >= min_docs
                                         and max(holders[key(x)]) != doc_id)]
        out.add((doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return out


def recurring_strings(rows, length=400):
    texts = {d: (t or "").encode("utf-8") for d, t in rows}
    seen = Counter(hash(t[i:i + length]) for t in texts.values() for i in range(len(t) - length + 1))
    out = set()
    for doc_id, text in texts.items():
        kept, spans, reach, removed = bytearray(), 0, 0, 0
        for i in range(len(text)):
            if i + length <= len(text) and seen[hash(text[i:i + length])] > 1:
                spans += i > reach or reach == 0
                reach = i + length
            if i < reach:
                removed += 1
            else:
                kept.append(text[i])
        out.add((doc_id, len(text), removed, spans, bytes(kept)))
    return out


def contamination(rows, items, window=10):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t or ""))
    windows = defaultdict(set)
    for item_id, text in items:
        w = words(text)
        for i in range(max(1, len(w) - window + 1) if w else 0):
            windows[tuple(w[i:i + window])].add(item_id)
    lengths = {len(w) for w in windows}
    out = set()
    for doc_id, text in rows:
        w, hit, found = words(text), set(), set()
        for n in lengths:
            for i in range(len(w) - n + 1):
                if own := windows.get(tuple(w[i:i + n])):
                    hit.update(range(i, i + n))
                    found |= own
        out.add((doc_id, len(w), len(hit), tuple(sorted(str(x) for x in found if x is not None))))
    return out


def shingles(text, n=5):
    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text or ""))
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def near_duplicates(rows, percent=80, n=5):
    """(id, shingles, component), by comparing all pairs that share a shingle."""
    sets = [(d, shingles(t, n)) for d, t in rows]
    parent = {d: d for d, _ in rows}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    holders, same = defaultdict(list), {}
    for k, (d, s) in enumerate(sets):
        if not s:
            continue
        first = same.setdefault(frozenset(s), d)
        if first != d:
            a, b = sorted((find(first), find(d)))
            parent[b] = a
            continue
        common = Counter(j for g in s for j in holders[g])
        for g in s:
            holders[g].append(k)
        for j, both in common.items():
            if 100 * both >= percent * (len(s) + len(sets[j][1]) - both):
                a, b = sorted((find(sets[j][0]), find(d)))
                parent[b] = a
    return {(d, len(s), find(d)) for d, s in sets}


def targets(sizes: dict, weights=(3, 1, 2), share=1.5, most=2.0) -> dict:
    """Target per source: share by weight, cap, and share the excess until all fits."""
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, left, open_ = dict.fromkeys(order, 0.0), share * sum(sizes.values()), set(order)
    while open_ and left > 1e-9:
        total, spare = sum(weight[s] for s in open_), 0.0
        for s in list(open_):
            target[s] += left * weight[s] / total
            if target[s] >= most * sizes[s]:
                spare += target[s] - most * sizes[s]
                target[s] = most * sizes[s]
                open_.discard(s)
        left = spare
    return target


def runs(words, least=6, exponent=4):
    """(start, length, period) of periodic runs, trying every period."""
    found = {}
    for q in range(1, len(words) // exponent + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            if i + q - start >= max(least, exponent * q):
                found.setdefault((start, i + q), q)
            i += 1
    return sorted(((s, e - s, q) for (s, e), q in found.items()), key=lambda r: (r[0], r[2]))


def collapsed(rows):
    out = set()
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        found = runs(words)
        gone = {i for s, n, q in found for i in range(s + q, s + n)}
        out.add((doc_id, len(words), tuple(found), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return out


def source_audit(rows, least_docs=30, top=50):
    """(lang, source, part, item, value, rank) of (text, lang, source) rows."""
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = Counter(re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower(text or "")))
        counts[lang or "", source or ""] += terms
        docs[lang or ""].update(set(terms))
    out = set()
    for lang in docs:
        kept = [t for t, n in docs[lang].items() if n >= least_docs]
        own = {s: c for (g, s), c in counts.items() if g == lang}
        shares = lambda c: {t: 1 + 10 ** 9 * (c[t] + 5) // (sum(c[t] for t in kept) + 5 * len(kept)) for t in kept}
        of, whole = {s: shares(c) for s, c in own.items()}, shares(sum(own.values(), Counter()))
        for source, p in of.items():
            pairs = [(-sum(abs(p[t] - q[t]) for t in kept), other.encode()) for other, q in of.items() if other != source]
            terms = [(whole[t] - p[t], t.encode()) for t in kept if own[source][t] and p[t] > whole[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, source, part, item.decode(), -value, k) for k, (value, item) in enumerate(items, 1)}
    return out


def best_fit(lengths, room):
    """How many sequences it takes to place each length where it leaves the least room."""
    free, used = Counter(), 0
    for n in sorted(lengths, reverse=True):
        fits = [r for r, sequences in free.items() if r >= n and sequences]
        least = min(fits, default=room)
        used += not fits
        free[least] -= bool(fits)
        free[least - n] += 1
    return used
