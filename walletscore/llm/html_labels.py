"""Training data for the default decision tree: hand-labelled blocks from synthetic page layouts."""

from walletscore.llm.html_blocks import ARTICLE, BESIDE, FURNITURE, UNMARKED, TextBlock

_ZONES = {
    "furniture": FURNITURE,
    "beside": BESIDE,
    "unmarked": UNMARKED,
    "article": ARTICLE,
}

# One block per line, with a blank line between pages.
# Columns: label, zone, block type, word count, linked word count, description.
_LABEL_TABLE = """
drop furniture text      1   1  menu item
drop furniture text      2   2  menu item
drop furniture text     14   0  advert
keep article   heading   8   0  headline
keep article   text     64   0  lead
keep article   text      3   0  one-line paragraph
keep article   text    120   6  paragraph with links
keep article   text      1   0  sign-off
drop furniture text     16   0  copyright

drop furniture text     48   2  cookie notice
drop furniture heading   2   0  site name
drop furniture text      7   7  menu
keep article   heading   1   0  headline
keep article   text      5   0  brief
drop furniture heading   1   0  comments title
drop furniture text     85   0  comment
drop furniture text    140   0  comment
drop furniture text     33   0  comment
drop furniture text      4   0  form label

drop furniture text      5   4  breadcrumb
keep article   heading   6   6  headline that links to itself
keep article   text     30  12  paragraph rich in links
keep article   heading   2   0  subheading
keep article   text      2   0  list item
keep article   text      4   2  list item with a link
keep article   text      2   0  list item
keep article   text     16  11  sentence that is mostly a citation
drop article   text      3   3  share links
drop article   text      7   7  link to another story
drop article   text      9   8  link to the next story
drop furniture text     60   0  about box in a sidebar
drop furniture text     26   3  legal notice

drop beside    text      6   6  menu
drop beside    text     22   0  notice
keep article   heading  11   0  headline
keep article   text    210   0  paragraph
keep article   text      9   0  quotation
keep article   text     41   0  paragraph
drop article   text      4   4  tag links
drop beside    heading   2   0  comments title
drop beside    text     70   0  comment
drop beside    text     38   0  comment
drop beside    text      8   0  copyright

drop furniture text     35   0  advert
keep article   text      1   0  verse
keep article   text      6   0  verse
drop furniture text     24   0  advert inside the article
keep article   text      7   0  verse
keep article   text     12   0  verse
drop furniture text     95   0  disclaimer
drop beside    text     44   5  teaser

drop unmarked  text      1   1  menu item
drop unmarked  text      2   2  menu item
drop unmarked  text      1   1  menu item
keep unmarked  heading   7   0  headline
keep unmarked  text     55   0  paragraph
keep unmarked  text      6   0  short paragraph
keep unmarked  text     90   9  paragraph with links
keep unmarked  text     11   0  closing sentence
drop unmarked  text      6   6  link to another story
drop unmarked  text      8   8  link to another story
drop unmarked  text      9   0  copyright

drop unmarked  text      3   0  site name
drop unmarked  text     10   8  menu with separators
keep unmarked  text     34   0  paragraph
keep unmarked  heading   3   0  subheading
keep unmarked  text     21   5  paragraph with links
keep unmarked  text      4   0  list item
keep unmarked  text      3   0  list item
keep unmarked  text      5   0  list item
keep unmarked  text     47   0  paragraph
drop unmarked  heading   2   0  title of a link list
drop unmarked  text      5   5  link
drop unmarked  text     24  14  teaser
drop unmarked  text     12   2  imprint

drop unmarked  heading   2   2  logo
drop unmarked  text      5   0  slogan
drop unmarked  text      6   6  menu
drop unmarked  text      7   0  advert
drop unmarked  text      4   3  breadcrumb
keep unmarked  text     12   0  opening sentence
keep unmarked  text    150   0  paragraph
keep unmarked  text      8   0  closing sentence
drop unmarked  text     40  38  tag cloud
drop unmarked  text      2   0  column title
drop unmarked  text      3   3  link
drop unmarked  text     14   0  address

drop unmarked  text      5   5  menu
keep unmarked  heading   4   0  headline
keep unmarked  text     14   0  brief
keep unmarked  text     19   0  brief
drop unmarked  text     11   5  footer links

drop unmarked  text      8   7  menu
keep unmarked  text     26   0  the only paragraph
drop unmarked  text      4   4  footer links

keep unmarked  heading   2   0  headline of a bare page
keep unmarked  text      4   0  paragraph
keep unmarked  text      2   0  paragraph

keep unmarked  text      1   0  bare word

keep unmarked  text      9   2  bare sentence with a link
keep unmarked  text     75   0  paragraph
"""


def _parse_labelled_block(line: str) -> tuple[TextBlock, bool]:
    label, zone, block_type, word_count, link_word_count, _ = line.split(maxsplit=5)
    block = TextBlock(
        _ZONES[zone],
        block_type == "heading",
        int(word_count),
        int(link_word_count) / int(word_count),
    )
    return block, label == "keep"


def load_labelled_pages() -> list[list[tuple[TextBlock, bool]]]:
    """Return each page as an ordered list of ``(block, is_main_text)`` pairs."""
    return [
        list(map(_parse_labelled_block, page.splitlines()))
        for page in _LABEL_TABLE.strip().split("\n\n")
    ]
