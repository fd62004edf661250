"""Default parameters for the long-running jobs. Each can be overridden by an argument."""

from typing import NamedTuple


class Box(NamedTuple):
    """A geographic bounding box in degrees, with inclusive bounds."""

    west: float
    south: float
    east: float
    north: float


# A streaming job publishes its top ten totals every two seconds.
BOARD_SIZE = 10
BATCH_SECONDS = 2

# The jobs' language filter, and the hashtag job's tracked terms and bounding box.
LANGUAGES = ("en",)
HASHTAG_TRACK = ("#",)
HASHTAG_BOX = Box(west=-130, south=-20, east=100, north=50)

# Watch lists for the hashtag and mental-health keyword leaderboards.
WATCHED_HASHTAGS = ("#amazon", "#apple", "#facebook", "#google", "#microsoft")
KEYWORDS = ("anxiety", "anxious", "depressed", "depression", "lonely", "stress")
WATCHED_TERMS = WATCHED_HASHTAGS + KEYWORDS

# The hashtags that assign a post to a company, for jobs run without a topic_tags table.
# A duplicated tag counts as two hits, but the post counts only once for the topic.
COMPANY_TAGS = {
    "Amazon": (
        "#alexa",
        "#amazon",
        "#amazonmusic",
        "#amazonprime",
        "#amazonvideo",
        "#audible",
        "#aws",
        "#echo",
        "#echodot",
        "#kindle",
    ),
    "Apple": (
        "#apple",
        "#imac",
        "#ipad",
        "#iphone",
        "#iphonexr",
        "#iphonexr",
        "#iphonexs",
        "#ipod",
        "#iwatch",
        "#macbookpro",
    ),
    "Google": (
        "#chromebook",
        "#chromecast",
        "#dialogflow",
        "#firebase",
        "#google",
        "#googleassistant",
        "#googlehome",
        "#googlehomemini",
        "#pixel",
        "#pixel3",
    ),
    "Ibm": (
        "#bpm",
        "#cognitivecomputing",
        "#db2",
        "#hyperledger",
        "#ibm",
        "#ibmblockchain",
        "#ibmcloud",
        "#ibmwebsphere",
        "#redhat",
        "#watson",
    ),
    "Microsoft": (
        "#azure",
        "#excel",
        "#microsoftoffice",
        "#microsoftword",
        "#office360",
        "#powerpoint",
        "#surface",
        "#surfacepro",
        "#windows",
        "#xbox",
    ),
}

# Common sentiment words by score, for jobs run without a lexicon table.
STARTER_WORDS = {
    1000: "amazing awesome best brilliant excellent fantastic outstanding perfect superb wonderful",
    750: "adore beautiful delightful excited great happy impressive love loved lovely thrilled",
    500: "clever enjoy friendly fun glad good grateful helpful nice pleased recommend reliable",
    250: "better calm cool easy fast handy hopeful like relief smooth solid sturdy thanks useful",
    -250: "boring confusing dull expensive flimsy noisy overpriced slow tired weak worried",
    -500: "annoying bad broken buggy dislike failure poor regret sad ugly unhappy unreliable worse",
    -750: "angry disappointed disappointing furious hate hated miserable painful scam useless",
    -1000: "atrocious awful disaster disgusting dreadful horrible pathetic terrible worst",
}
STARTER_LEXICON = {
    word: score for score, words in STARTER_WORDS.items() for word in words.split()
}
