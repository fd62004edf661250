"""Constants for the text formats exchanged with external programs."""

# Separates the post text from its sentiment in a labelled line.
DELIMITER = "|||||"

# Separates the sentiment from the topic in a sentiment board key.
KEY_SEPARATOR = "|"

# The line that terminates each record in the text archive.
ARCHIVE_RULE = "-" * 42

# Templates for a printed board: the banner and the two entry layouts.
BANNER = "----------- {time:%Y-%m-%d %H:%M:%S} -----------"
COLON_LINE = "{key}: {n}"
PADDED_LINE = "{key:<40} {n}"
