"""A synthetic bulleted list and its expected records, derived by hand."""

DOCUMENT = """Review Committee List
• Early Entry
2024
• The Ember Series: Nora Quill
    o First Spark, Penn
    o Second
      Flame
• The Frost Series
    o Rime, Penn
• Salt Road, Ivo Penn, June 3,
2011
    o Loose Leaf

Page 1,
2023
• Harbor Digest, June 2018
• X
• A Series of Tides
• 2022

      • Deep Bullet
oops"""

EXPECTED_RECORDS = [
    (2, "Early Entry", None, None, "book", None),
    (5, "The Ember Series: First Spark", "Nora Quill", "2024", "book", None),
    (6, "The Ember Series: Second Flame", "Nora Quill", "2024", "book", None),
    (9, "The Frost Series: Rime", "Penn", "2024", "book", None),
    (10, "Salt Road", "Ivo Penn", "2024", "book", None),
    (12, "Loose Leaf", None, "2024", "book", None),
    (16, "Harbor Digest, June 2018", None, "2023", "periodical", None),
    (22, "ps", None, "2022", "book", None),
]
