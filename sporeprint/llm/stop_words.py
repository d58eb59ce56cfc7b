"""Stop words, which are frequent in natural prose but rare in lists, menus and keyword spam."""

# The most common articles, prepositions, conjunctions and forms of "to be" in English, German, French and Spanish.
STOP_WORDS = {
    "en": "a an and are as at be by for from in is it not of on or that the this to was with",
    "de": "als auf das dem den der des die ein eine für im in ist mit nicht sich und von zu",
    "fr": "au dans de des du en est et la le les par pas pour que qui sur un une",
    "es": "al con de del el en es la las lo los no para por que se un una y",
}

ALL_STOP_WORDS = tuple(
    sorted({word for words in STOP_WORDS.values() for word in words.split()})
)
