"""Product column names, in schema order."""

LABEL = "nova_group"
CLASSES = (1, 2, 3, 4)

ENERGY = "energy_100g"
FAT = "fat_100g"
SATURATED_FAT = "saturated_fat_100g"
CARBOHYDRATES = "carbohydrates_100g"
SUGARS = "sugars_100g"
FIBER = "fiber_100g"
PROTEINS = "proteins_100g"
SALT = "salt_100g"
SODIUM = "sodium_100g"

MASS_NUTRIENTS = (
    FAT,
    SATURATED_FAT,
    CARBOHYDRATES,
    SUGARS,
    FIBER,
    PROTEINS,
    SALT,
    SODIUM,
)
NUTRIENTS = (ENERGY, *MASS_NUTRIENTS)
# Sodium is redundant with salt, so neither the nutrition facts panel nor the models use it.
PANEL_NUTRIENTS = tuple(name for name in NUTRIENTS if name != SODIUM)

PRODUCT_NAME = "product_name"
BRANDS = "brands"
CATEGORIES = "categories_tags"
INGREDIENTS = "ingredients_pseudo_text"

TEXT_COLUMNS = (PRODUCT_NAME, BRANDS, CATEGORIES, INGREDIENTS)
COUNT_COLUMNS = ("additives_n", "ingredients_n", "unknown_ingredients_n")
FLAG_COLUMNS = (
    "fiber_100g_was_missing",
    "sodium_100g_was_missing",
    "text_was_missing",
    "nutrients_all_missing",
)

NUMERIC_COLUMNS = (*COUNT_COLUMNS, *NUTRIENTS)
RAW_INPUTS = (*TEXT_COLUMNS, *NUMERIC_COLUMNS)
MODEL_INPUTS = (*RAW_INPUTS, *FLAG_COLUMNS)
RAW_COLUMNS = ("code", *TEXT_COLUMNS, *COUNT_COLUMNS, LABEL, *NUTRIENTS)
CLEAN_COLUMNS = (*RAW_COLUMNS, *FLAG_COLUMNS)

UNKNOWN = "unknown"
