"""Texts that insult or threaten, found by their words.

Polite and abusive prose have the same shape, so this reads words: a list of
insults and threats in English, German, French and Spanish, matched as whole
words in any case. One insult in a long text is mostly a quotation, so the
share of abusive words decides, not their presence.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from claimsflow.llm.text_arrays import prefix_sums, row_of, span_hash, utf8, word_hashes, word_spans

# What one occurrence counts. Words that also have a harmless sense count half.
THREAT, INSULT, UNSURE = 3.0, 1.0, 0.5
TERMS = {
    THREAT: """kill yourself|kill you|go die|hope you die|deserve to die|beat you up|hunt you down|hurt you badly
        |bring dich um|bringe dich um|umbringen werde ich dich|mach dich fertig|stirb endlich|töte dich|verrecke
        |vais te tuer|va crever|va mourir|te faire la peau|crève donc
        |voy a matarte|te voy a matar|te mataré|ojalá te mueras|muérete""",
    INSULT: """idiot|idiots|idiotic|moron|morons|moronic|imbecile|imbeciles|cretin|cretins|dumbass|dimwit|dimwits|halfwit
        |nitwit|stupid|scum|scumbag|scumbags|lowlife|lowlifes|asshole|assholes|bastard|bastards|bitch|bitches|jackass
        |dickhead|douchebag|retard|retarded|shithead|fuckwit|wanker|wankers|pathetic|worthless|disgusting|shut up
        |piss off|fuck you|fuck off|screw you
        |idioten|idiotin|vollidiot|vollidioten|trottel|dummkopf|dummköpfe|schwachkopf|blödmann|arschloch|arschlöcher
        |mistkerl|miststück|abschaum|wichser|hurensohn|missgeburt|drecksack|vollpfosten|halt die fresse|verpiss dich
        |idiote|idiotes|imbécile|imbéciles|crétin|crétins|crétine|débile|débiles|connard|connards|connasse|salaud|salauds
        |salope|salopes|enculé|enculés|abruti|abrutis|abrutie|ordure|ta gueule|va te faire foutre|fils de pute
        |idiota|idiotas|imbécil|imbéciles|estúpido|estúpida|estúpidos|estúpidas|gilipollas|cabrón|cabrones|pendejo
        |pendejos|pendeja|subnormal|malnacido|malparido|hijo de puta|vete a la mierda|cállate la boca""",
    UNSURE: """trash|garbage|clown|clowns|loser|losers|fool|fools|freak|freaks|creep|creeps|pig|pigs|vermin|crap|dumb|ugly
        |coward|cowards|parasite|parasites
        |dreck|versager|versagerin|ekelhaft|widerlich|wertlos|schwein|schweine|dumm|feigling|ungeziefer
        |déchet|déchets|minable|minables|stupide|stupides|dégoûtant|dégoûtante|lâche|porc|vermine
        |basura|payaso|payasa|payasos|perdedor|perdedora|patético|patética|asqueroso|asquerosa|inútil|cobarde|escoria""",
}
# A text is abusive from this count on, and from this count a word on.
LEAST, LEAST_SHARE = 1.0, 0.005


def _letters() -> np.ndarray:
    """Each byte in lower case; a space for what is neither letter, digit nor part of a longer character."""
    code = np.arange(256, dtype=np.uint8)
    code[65:91] += 32
    code[[c for c in range(128) if not chr(c).isalnum()]] = 32
    return code


LETTERS = _letters()


def _plain(data: np.ndarray) -> np.ndarray:
    """Lower-case words with spaces between them, byte for byte."""
    out = LETTERS[data]
    for lead, length in ((0xC2, 2), (0xE2, 3)):  # typographic marks and symbols
        at = np.flatnonzero(data == lead)
        out[at] = 32
        for step in range(1, length):
            tail = at[at + step < len(data)] + step
            out[tail[data[tail] & 0xC0 == 0x80]] = 32
    accented = np.flatnonzero(data[:-1] == 0xC3) + 1
    out[accented[(data[accented] >= 0x80) & (data[accented] <= 0x9E)]] += 32
    return out


def _word_sums(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums from which runs of words are hashed, and the word index at which each row begins."""
    plain = _plain(data)
    starts, ends, begins = word_spans(plain, offsets)
    return prefix_sums(word_hashes(plain, starts, ends)), begins


def _known_terms() -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """For each number of words: the sorted hashes of the terms, and what each counts."""
    value = {" ".join(term.split()): count for count, terms in TERMS.items() for term in terms.split("|")}
    sums, begins = _word_sums(*utf8(pa.array(list(value))))
    hashes, sizes, counts = span_hash(sums, begins[:-1], begins[1:]), np.diff(begins), np.array(list(value.values()))
    found = {}
    for size in np.unique(sizes):
        order = np.flatnonzero(sizes == size)[np.argsort(hashes[sizes == size])]
        found[int(size)] = hashes[order], counts[order]
    return found


KNOWN = _known_terms()


def abusive(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each text, whether insults and threats make up a notable share of its words."""
    sums, begins = _word_sums(data, offsets)
    n_words, total = np.diff(begins), np.zeros(len(offsets) - 1)
    row = row_of(begins, len(sums) - 1)
    for size, (hashes, counts) in KNOWN.items():
        first = np.arange(len(row) - size + 1)
        first = first[row[first] == row[first + size - 1]]
        found = span_hash(sums, first, first + size)
        place = np.minimum(np.searchsorted(hashes, found), len(hashes) - 1)
        hit = hashes[place] == found
        total += np.bincount(row[first[hit]], counts[place[hit]], minlength=len(total))
    return (total >= LEAST) & (total >= LEAST_SHARE * n_words)
