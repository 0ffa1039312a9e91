"""Default configuration: business constants shared by the jobs.

Everything here is data, not control flow; jobs take these as default
parameters so a deployment can override them.
"""

from __future__ import annotations

from dataclasses import dataclass

# Archive holding the one-off 2023-2025 history export.
HISTORY_ARCHIVE = "storico_2023_2025.zip"

# Snapshot table names as they appear in the exports.
ORDER_LINES = "dbo_ordini_righe"
ORDER_HEADERS = "dbo_ordini_testate_pag"
MOVEMENTS = "dbo_movimenti"
ATTRIBUTES = "dbo_m2_additional_attributes"
ARTICLES = "dbo_m2_articoli"

# Merge keys of the snapshot tables.
TABLE_KEYS: dict[str, list[str]] = {
    "dbo_clienti_ordini": ["CHIAVE"],
    "dbo_clienti_destinazioni_ordini": ["CHIAVE"],
    "dbo_giacenze": ["ID"],
    "dbo_giacenze_extra": ["ID"],
    ATTRIBUTES: ["id"],
    ARTICLES: ["id"],
    MOVEMENTS: ["SKU", "MAGAZZINO", "DATA_MOVIMENTO", "DOCUMENTO", "NOMEFILE", "ID"],
    ORDER_LINES: ["ORDINE", "NUMERO_RIGA"],
    ORDER_HEADERS: ["ORDINE"],
}

# How kept tables lie in buckets, from key columns that grow with time: a weekly export then touches few of them.
TABLE_BUCKETS: dict[str, str] = {
    ORDER_LINES: "ORDINE div 10000",
    ORDER_HEADERS: "ORDINE div 10000",
    MOVEMENTS: "left(DATA_MOVIMENTO, 6)",
}

# Weekly export folder and snapshot age limit.
WEEKLY_FOLDER = "export_settimanale"
HISTORY_FOLDER = "storico"
MAX_AGE_DAYS = 6

# Unicode White_Space characters, stripped from both ends of every string.
WHITESPACE = (
    "\t\n\u000b\u000c\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# The 33 attribute keys read from key=value rows, in output order.
# tax_class_name is published as iva.
ATTRIBUTE_KEYS = [
    "fornitore", "ean", "pdf", "genere", "marca", "costo", "dimensioni",
    "dettagli", "manufacturer", "tp_ds", "diametro_ruote", "ebay_it", "personaggio",
    "amazon_price_it", "amazon_price_fr", "amazon_price_de", "amazon_price_gb", "amazon_price_es",
    "amazon_price_it_sconto", "amazon_price_fr_sconto", "amazon_price_gb_sconto",
    "amazon_price_de_sconto", "amazon_price_es_sconto",
    "amazon_it_special_to_date", "amazon_fr_special_to_date", "amazon_de_special_to_date",
    "amazon_es_special_to_date", "amazon_gb_special_to_date",
    "special_to_date", "special_from_date", "tax_class_name",
    "privalia_mktplace", "privalia_mktplace_raccomanded",
]
ATTRIBUTE_ALIASES = {"tax_class_name": "iva"}

# Cost and the ten marketplace prices, published with a decimal comma.
PRICE_ATTRIBUTES = [
    "costo",
    "amazon_price_it", "amazon_price_fr", "amazon_price_de", "amazon_price_gb", "amazon_price_es",
    "amazon_price_it_sconto", "amazon_price_fr_sconto", "amazon_price_gb_sconto",
    "amazon_price_de_sconto", "amazon_price_es_sconto",
]

# Article columns passed through to the catalog unchanged.
ARTICLE_PASSTHROUGH = ["product_type", "categories", "color", "size", "price", "special_price", "qty", "parent"]

# Article text columns decoded from HTML entities.
ARTICLE_TEXT = ["name", "description", "short_description"]

# Single images, in catalog order, then the ten gallery slots.
SINGLE_IMAGES = ["base_image", "thumbnail_image", "small_image"]
GALLERY_SLOTS = 10

# Ordered, case-sensitive supplier spelling fixes: (old, new).
SUPPLIER_PAIRS = [
    ("Brixo Toys S.r.l.", "Brixo Toys Srl"),
    ("LUDOMANIA SRL", "Ludomania S.r.l."),
]

# Default public prefix of product images.
IMAGE_PREFIX = "https://media.example.com/catalog/product/"

# HTML entities decoded in one pass, case-sensitive: entity body -> text.
ENTITIES = {
    "quot": "'", "#34": "'", "#39": "'", "apos": "'",
    "amp": "&", "#38": "&",
    "lt": "<", "#60": "<",
    "gt": ">", "#62": ">",
    "agrave": "à", "egrave": "è", "eacute": "é", "igrave": "ì", "ograve": "ò", "ugrave": "ù",
    "Agrave": "À", "Egrave": "È", "Eacute": "É", "Igrave": "Ì", "Ograve": "Ò", "Ugrave": "Ù",
    "nbsp": " ", "#160": " ",
    "euro": "€", "#8364": "€",
    "copy": "©",
    "reg": "®",
    "ndash": "-", "#8211": "-",
}

# Retention of dated report copies.
RETAIN_COPIES = {"supplier": 10, "stock": 10, "catalog": 4}


@dataclass(frozen=True)
class SizeClass:
    """One size-class rule: sorted sides in cm, weights in grams, None = no limit."""

    table: str
    name: str
    short: float | None
    middle: float | None
    long: float | None
    billable: float
    volumetric: float | None
    step: int


# Size classes, tested in this order within a table; limits are inclusive.
# Step 0 is a flat fee; otherwise the fee grows per step of that many grams.
SIZE_CLASSES = [
    SizeClass("B", "Pacco piccolo 1", 7, 25, 35, 3900, None, 100),
    SizeClass("B", "Pacco piccolo 2", 9, 25, 35, 3900, None, 100),
    SizeClass("B", "Pacco piccolo 3", 12, 25, 35, 3900, None, 100),
    SizeClass("B", "Pacco medio 1", 6, 30, 40, 11900, None, 100),
    SizeClass("B", "Pacco medio 2", 20, 30, 40, 11900, None, 100),
    SizeClass("B", "Pacco grande 1", 10, 34, 45, 11900, None, 100),
    SizeClass("B", "Pacco grande 2", 26, 34, 45, 11900, None, 100),
    SizeClass("A", "Busta leggera", 2.5, 23, 33, 100, None, 0),
    SizeClass("A", "Busta standard", 2.5, 23, 33, 460, None, 0),
    SizeClass("A", "Busta grande", 4, 23, 33, 960, None, 0),
    SizeClass("A", "Busta extra large", 6, 23, 33, 960, None, 0),
    SizeClass("A", "Pacco piccolo", 12, 25, 35, 3900, 2100, 0),
    SizeClass("A", "Pacco standard", 26, 34, 45, 11900, 7960, 0),
    SizeClass("A", "Fuori misura piccolo", 46, 46, 61, 1760, 25820, 1000),
    SizeClass("A", "Fuori misura standard leggero", 60, 60, 101, 15000, 72720, 1000),
    SizeClass("A", "Fuori misura standard pesante", 60, 60, 101, 23000, 72720, 1000),
    SizeClass("A", "Fuori misura standard grande", 60, 60, 120, 23000, 86400, 1000),
    SizeClass("A", "Fuori misura ingombrante", 60, 60, 120, 23000, 126000, 1000),
    SizeClass("A", "Fuori misura pesante", None, None, None, 31500, 126000, 1000),
]

UNKNOWN_TABLE = "Tabella sconosciuta"

# Volumetric grams = product of the sides in cm divided by this.
VOLUMETRIC_DIVISOR = 5

# Rate cards: lanes of each card's rows, in the card's order.
CARD_LANES = {
    "IT_DE_A": ["UK_GBP", "CEP_EUR", "DE_EUR", "FR_EUR", "IT_EUR", "ES_EUR", "NL_EUR", "SE_SEK", "PL_PLN", "BE_EUR"],
    "IT_DE_B": ["UK_GBP", "CEP_EUR", "DE_EUR", "FR_EUR", "IT_EUR", "ES_EUR", "NL_EUR", "PL_PLN", "BE_EUR", "SE_SEK"],
    "FR_SP_A": ["CEP_IT_ES_FR_EUR", "DE_EUR", "NL_BE_EUR", "SE_SEK", "PL_PLN", "UK_to_DE_FR_IT_ES_EUR",
                "UK_to_NL_EUR", "UK_to_SE_SEK", "DE_FR_IT_ES_to_UK_GBP"],
    "FR_SP_B": ["CEP_EUR", "DE_EUR", "FR_EUR", "IT_EUR", "ES_EUR", "NL_BE_EUR", "PL_PLN", "SE_SEK",
                "DE_FR_IT_ES_to_UK_GBP", "UK_to_DE_FR_IT_ES_EUR", "UK_to_NL_BE_EUR", "UK_to_SE_SEK",
                "UK_to_DE_FR_IT_ES_GBP"],
}

# Each card's price-list region and rate table (A or B).
CARD_PAGES = {
    "IT_DE_A": ("IT_DE", "A"),
    "IT_DE_B": ("IT_DE", "B"),
    "FR_SP_A": ("FR_SP", "A"),
    "FR_SP_B": ("FR_SP", "B"),
}

# Priced markets: market -> rate table -> (card, lane).
MARKET_LANES = {
    "IT": {"A": ("IT_DE_A", "IT_EUR"), "B": ("IT_DE_B", "IT_EUR")},
    "DE": {"A": ("IT_DE_A", "DE_EUR"), "B": ("IT_DE_B", "DE_EUR")},
    "FR": {"A": ("FR_SP_A", "CEP_IT_ES_FR_EUR"), "B": ("FR_SP_B", "FR_EUR")},
    "SP": {"A": ("FR_SP_A", "CEP_IT_ES_FR_EUR"), "B": ("FR_SP_B", "ES_EUR")},
}
MARKETS = ["IT", "DE", "FR", "SP"]

# Layout: target languages of the infographics.
LANGUAGES = ["en", "fr", "de", "es", "nl"]

# Layout: padding (left, top, right, bottom) of a word mask, in pixels.
MASK_PADDING = (6, 4, 12, 4)

# Layout: frame width factor by role (else 1.10) and height limit factor (else 1.25).
FRAME_WIDTH = {"Titolo": 1.50, "Callout": 1.15, "Paragrafo": 1.02}
FRAME_WIDTH_DEFAULT = 1.10
FRAME_HEIGHT = {"Titolo": 1.30}
FRAME_HEIGHT_DEFAULT = 1.25
FRAME_MARGIN = 30
# A title this close to the middle (fraction of image width) is centred.
TITLE_CENTRE_TOLERANCE = 0.15
MAX_REVIEW_ATTEMPTS = 3

# Inbox routing of arriving files.
PROCESSED_MARK = "_elaborato"
IMAGE_SUFFIXES = [".png", ".jpg", ".jpeg", ".webp"]
