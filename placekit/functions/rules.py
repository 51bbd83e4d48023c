"""Vocabularies and regional constants.

Every rule set the jobs use lives here as plain data, so a team can point the
engine at another metro area by passing a different instance instead of
editing operator code. The defaults describe the Twin Cities metro area.
"""

from __future__ import annotations

from dataclasses import dataclass, field


def _labelled(label: str, values: str) -> dict[str, str]:
    return {v: label for v in values.split()}


# Theme extraction: (theme name, tag key, value list). A theme matches an
# element when any listed value occurs anywhere inside the tag value
# (unanchored, case-sensitive), in this order.
THEMES: tuple[tuple[str, str, tuple[str, ...]], ...] = (
    ("food_drink", "amenity", tuple(
        "restaurant cafe fast_food bar pub ice_cream food_court bubble_tea biergarten bbq".split())),
    ("edu_health_finance", "amenity", tuple(
        "school university college kindergarten library hospital clinic pharmacy dentist doctors "
        "veterinary nursing_home bank atm bureau_de_change".split())),
    ("transport_public", "amenity", tuple(
        "parking fuel bus_station car_rental car_wash charging_station cinema theatre nightclub casino "
        "community_centre arts_centre place_of_worship post_office police fire_station townhall "
        "courthouse recycling toilets".split())),
    ("shops", "shop", tuple(
        "supermarket mall department_store clothes second_hand convenience electronics books bakery "
        "butcher hardware florist alcohol furniture shoes jewelry optician toys sports pet "
        "garden_centre car bicycle music gift cosmetics mobile_phone stationery art antiques deli "
        "seafood health_food dry_cleaning laundry".split())),
    ("leisure", "leisure", tuple(
        "park playground sports_centre fitness_centre swimming_pool golf_course marina nature_reserve "
        "stadium ice_rink bowling_alley dog_park garden amusement_arcade escape_game".split())),
    ("nature", "natural", tuple("water beach wetland wood grassland river".split())),
    ("tourism", "tourism", tuple(
        "museum hotel attraction viewpoint zoo camp_site hostel motel guest_house theme_park artwork "
        "gallery aquarium information".split())),
)

# Category taxonomy: tag value -> category, one map per tag, consulted in the
# order amenity, shop, leisure, natural, tourism (exact, case-sensitive).
AMENITY_CATEGORIES: dict[str, str] = {
    **_labelled("Food & Drink", "restaurant cafe fast_food bar pub ice_cream food_court bubble_tea "
                                "biergarten bbq"),
    **_labelled("Education", "school university college kindergarten library public_bookcase"),
    **_labelled("Health", "hospital clinic pharmacy dentist doctors veterinary nursing_home"),
    **_labelled("Finance", "bank atm bureau_de_change"),
    **_labelled("Transport", "parking fuel bus_station car_rental car_wash charging_station "
                             "bicycle_rental ferry_terminal"),
    **_labelled("Entertainment", "cinema theatre nightclub casino arts_centre community_centre"),
    **_labelled("Public Services", "place_of_worship post_office police fire_station townhall "
                                   "courthouse recycling toilets"),
}
SHOP_CATEGORIES: dict[str, str] = {
    **_labelled("Grocery & Food", "supermarket convenience bakery butcher deli seafood health_food "
                                  "alcohol"),
    **_labelled("Food & Drink", "pastry coffee"),
    **_labelled("Shopping", "clothes second_hand electronics books hardware florist furniture shoes "
                            "jewelry optician toys sports pet garden_centre car bicycle music gift "
                            "cosmetics mobile_phone stationery art antiques mall department_store"),
    **_labelled("Services", "dry_cleaning laundry"),
}
LEISURE_CATEGORIES: dict[str, str] = _labelled(
    "Leisure", "park playground sports_centre fitness_centre swimming_pool golf_course marina "
               "nature_reserve stadium ice_rink bowling_alley dog_park garden amusement_arcade "
               "escape_game music_venue")
NATURAL_CATEGORIES: dict[str, str] = _labelled(
    "Nature", "water beach wetland wood grassland river")
TOURISM_CATEGORIES: dict[str, str] = _labelled(
    "Tourism", "museum hotel attraction viewpoint zoo camp_site hostel motel guest_house theme_park "
               "artwork gallery aquarium information")

# The 14 category labels and the pivot column that counts each.
CATEGORY_COLUMNS: tuple[tuple[str, str], ...] = (
    ("Food & Drink", "food_and_drink"),
    ("Grocery & Food", "grocery_and_food"),
    ("Shopping", "shopping"),
    ("Leisure", "leisure"),
    ("Education", "education"),
    ("Health", "health"),
    ("Finance", "finance"),
    ("Transport", "transport"),
    ("Tourism", "tourism"),
    ("Entertainment", "entertainment"),
    ("Public Services", "public_services"),
    ("Nature", "nature"),
    ("Services", "services"),
    ("Other", "other"),
)

# City tiers: exact, case-sensitive city names.
METRO_CORE_CITIES: tuple[str, ...] = ("Minneapolis", "Saint Paul", "St. Paul")
INNER_SUBURB_CITIES: tuple[str, ...] = (
    "Bloomington", "Plymouth", "Brooklyn Park", "Maple Grove", "Woodbury", "Eagan", "Burnsville",
    "Eden Prairie", "Minnetonka", "Edina", "St. Louis Park", "Richfield", "Roseville", "Maplewood",
    "Blaine", "Coon Rapids",
)

# Business type: substrings of the upper-cased name, first label wins.
CORPORATE_MARKERS: tuple[str, ...] = ("LLC", "INC", "CORP", "LTD")
NATIONAL_CHAINS: tuple[str, ...] = (
    "MCDONALD", "STARBUCKS", "SUBWAY", "WALMART", "TARGET", "WALGREENS", "CVS", "ALDI", "DOMINO",
    "TACO BELL", "BURGER KING", "WENDY", "CHIPOTLE", "CHICK-FIL-A", "DUNKIN", "PANERA", "CULVER",
    "HOLIDAY", "KWIK TRIP",
)
LOCAL_MARKERS: tuple[str, ...] = (
    "MINNEAPOLIS", "SAINT PAUL", "ST PAUL", "MINNESOTA", "TWIN CITIES", "MN ",
)

# Cuisine regions: lower-cased slot values per region, in priority order.
CUISINE_REGIONS: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("Asian", tuple(
        "vietnamese chinese japanese korean thai asian filipino malaysian taiwanese lao laotian hmong "
        "cantonese sichuan dim_sum ramen sushi teppanyaki poke mongolian_grill bubble_tea milk_tea "
        "tibetan nepalese himalayan indonesian singaporean".split())),
    ("American", tuple(
        "american burger bbq barbecue southern soul_food comfort_food diner hot_dog hotdog "
        "cheesesteak american_indian indigenous hawaiian tex-mex cajun bar_and_grill steak "
        "steak_house fried_chicken wings supper_club regional".split())),
    ("Latin American", (
        "mexican", "latin", "latin_american", "latin american", "latin_fusion", "salvadoran",
        "salvadorian", "el_salvadoran", "el_salvadorian", "colombian", "venezuelan", "ecuadorian",
        "equadorian", "brazilian", "cuban", "caribbean", "jamaican", "argentinian", "peruvian",
        "tacos", "burrito", "empanada", "mayan")),
    ("Middle Eastern & African", tuple(
        "middle_eastern arab lebanese turkish moroccan afghan persian mediterranean kebab falafel "
        "african east_african ethiopian eritrean somali somalian uzbek pakistani indian "
        "north-indian".split())),
    ("European", tuple(
        "italian french german greek spanish irish swedish ukrainian european pizza pasta tapas "
        "crepe creperie bistro fish_and_chips pretzel schnitzel".split())),
)

NO_ETHNICITY_LABEL = "No Ethnicity Tag"

# Reply used when a recommendation request finds no place near it.
NO_PLACES_REPLY = ("I couldn't find any POIs near that location. "
                   "Try moving the map or widening the radius.")


@dataclass(frozen=True)
class Region:
    """Regional parameters of the pipeline; defaults are the Twin Cities."""

    south: float = 44.7
    west: float = -93.7
    north: float = 45.2
    east: float = -92.9
    center_lat: float = 44.98
    center_lon: float = -93.27
    default_lat: float = 44.9778
    default_lon: float = -93.2650
    default_state: str = "MN"
    state_aliases: tuple[str, ...] = ("MINNESOTA",)
    metro_core: tuple[str, ...] = METRO_CORE_CITIES
    inner_suburbs: tuple[str, ...] = INNER_SUBURB_CITIES
    home_cities: tuple[str, ...] = ("Saint Paul", "St. Paul")
    home_postcode: str = "55105"


@dataclass(frozen=True)
class Taxonomy:
    """Tag-to-category maps, consulted in field order."""

    amenity: dict = field(default_factory=lambda: dict(AMENITY_CATEGORIES))
    shop: dict = field(default_factory=lambda: dict(SHOP_CATEGORIES))
    leisure: dict = field(default_factory=lambda: dict(LEISURE_CATEGORIES))
    natural: dict = field(default_factory=lambda: dict(NATURAL_CATEGORIES))
    tourism: dict = field(default_factory=lambda: dict(TOURISM_CATEGORIES))

    def in_order(self) -> tuple[tuple[str, dict], ...]:
        return (("amenity", self.amenity), ("shop", self.shop), ("leisure", self.leisure),
                ("natural", self.natural), ("tourism", self.tourism))


TWIN_CITIES = Region()
DEFAULT_TAXONOMY = Taxonomy()
