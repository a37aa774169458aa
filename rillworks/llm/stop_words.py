"""Stop words for English, German, French and Spanish: the function words most frequent in natural prose."""

_STOP_WORDS_BY_LANGUAGE = {
    "en": "a an and are as at be by for from have in is it of on or that the this to was with",
    "de": "auf das dem den der des die ein eine für im in ist mit nicht sich und von zu",
    "fr": "au avec dans de des du en est et la le les par pas pour que qui sur un une",
    "es": "al con de del el en la las lo los no para por que se su un una y",
}

STOP_WORDS = frozenset(" ".join(_STOP_WORDS_BY_LANGUAGE.values()).split())
