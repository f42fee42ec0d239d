"""Lowercase word lists for English, French, German and Spanish."""

# Articles and forms of "to be": the most frequent words in prose.
ARTICLES_AND_COPULAS = """
    a an the is are was were be
    le la les un une des est sont
    der die das den dem ein eine ist sind
    el los las una es son
""".split()

# Prepositions, conjunctions, pronouns and auxiliaries.
OTHER_FUNCTION_WORDS = """
    of to in for on with as by at from and or but not that this it he she they we you has have had
    de du en à au pour par dans avec sur et ou mais pas ne que qui il elle ce se
    von zu mit auf für im aus bei und oder aber nicht dass sich er sie wir
    del al por con para y o pero no su lo como
""".split()

COMMON_WORDS = (*ARTICLES_AND_COPULAS, *OTHER_FUNCTION_WORDS)

# English numerals and multiples.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen half quarter twice thrice
""".split()

# Units of length, mass, volume, time and money, as singular nouns and as symbols.
UNIT_NOUNS = """
    millimeter centimeter meter kilometer millimetre centimetre metre kilometre yard mile
    milligram gram kilogram ton tonne ounce pound milliliter liter litre pint gallon
    second minute hour day week month year cent dollar euro degree
""".split()
UNIT_WORDS = (
    *UNIT_NOUNS,
    *(f"{noun}s" for noun in UNIT_NOUNS),
    *"inch inches foot feet percent mm cm m km ft mi mg g kg oz lb lbs ml l min h mph kph".split(),
)
