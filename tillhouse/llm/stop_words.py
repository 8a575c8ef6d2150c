"""Stop words, which are frequent in prose and rare in menus, lists and low-quality text."""

# The most common articles, prepositions, conjunctions, pronouns and auxiliaries in each language.
_STOP_WORDS_BY_LANGUAGE = {
    "de": "aber als am an auch auf aus bei das dem den der des die ein eine einen er es für hat "
    "ich im in ist mit nach nicht oder sich sie sind und von war wie wir zu",
    "en": "a an and are as at be but by for from had has have he in is it not of on or she that "
    "the they this to was we were which will with you",
    "es": "a al como con de del el en es la las lo los más no o para pero por que se su un una y",
    "fr": "à au avec ce dans de des du elle en est et il la le les mais ne nous ou par pas pour "
    "que qui se sont sur un une",
    "it": "che con da del della di e è gli il in la le non per si sono un una",
    "nl": "dat de die een en het in is met niet op te van voor zijn",
    "pt": "a as com da de do e é em não o os para por que se um uma",
}

STOP_WORDS = frozenset(
    word for words in _STOP_WORDS_BY_LANGUAGE.values() for word in words.split()
)
