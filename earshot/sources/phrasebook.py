"""Fictional names and transcript templates for generating synthetic customers and calls."""

FIRST_NAMES = (
    "Adaeze Bruno Chiara Dmitri Elif Farid Greta Hiro Imani Joaquin Kalinda Lasse Mirela Nikhil "
    "Oona Pavel Quilla Rashida Soren Tamsin Ulises Vesna Wanjiru Xavi Yuna Zoltan"
).split()
LAST_NAMES = (
    "Abara Bellweather Castellan Drozd Eriksdotter Fontaine Galanis Haddad Ishikawa Jaramillo "
    "Kovalenko Lindqvist Mbeki Nakoa Okonkwo Pellerin Quintero Rautio Sandoval Thackeray Umarov "
    "Vantongeren Wojcik Yilmaz Zabala"
).split()

GREETINGS = (
    "Care line, you have my full attention.",
    "It's a wonderful day at the help desk. Go ahead.",
    "You've reached the shop. Delivery, billing or something else?",
)
REPLIES = (
    "One moment while I bring up the record.",
    "Excellent, I have it on my screen and will note it down.",
    "That would be awful to leave open, so I'll see to it now.",
)

# Customer opening lines, keyed by call category.
REQUESTS = {
    "Order Status": (
        "Could you give me the status of the {product}?",
        "I'd like to hear whether the {product} has been dispatched.",
    ),
    "Product Issue": (
        "The {product} stopped working on the second day.",
        "Does the warranty on the {product} cover a loose seam?",
    ),
    "Return or Exchange": (
        "I need to return the {product} that my aunt sent me.",
        "May I exchange the {product} at a branch?",
    ),
    "Billing or Refund": (
        "The invoice for the {product} has a line I can't place.",
        "When does the refund for the {product} reach my bank?",
    ),
    "Shipping or Tracking": (
        "The courier left a card about the {product}.",
        "Which depot has the parcel with the {product}?",
    ),
    "Loyalty or Rewards": (
        "How many points did the {product} earn me?",
        "Can my voucher go towards the {product}?",
    ),
    "Product Inquiry": (
        "What are the dimensions of the {product}?",
        "Is the {product} in stock near the harbour?",
    ),
    "Cancellation": (
        "Please cancel the {product}, my plans have changed.",
        "I'm ringing about the cancellation of the {product}.",
    ),
    "Feedback or Complaint": (
        "I have some feedback on how the {product} was sold to me.",
        "Could a manager ring me about the {product}?",
    ),
    "Website Issue": (
        "The website logs me out when I open the {product}.",
        "The checkout asks for my password twice for the {product}.",
    ),
}

# Customer closing lines, keyed by tone.
CLOSINGS = {
    "positive": (
        "Brilliant, you have been very helpful.",
        "That was not bad at all.",
        "I'm delighted with how that went.",
    ),
    "neutral": (
        "Understood, I'll make a note of it.",
        "All right, that answers it.",
        "I'll think it over and ring back.",
    ),
    "negative": (
        "Frankly this has been terrible from start to finish.",
        "I'm not happy with that answer.",
        "What a useless way to run a shop.",
    ),
}

# Fallback product catalog, keyed by product category.
PRODUCTS = {
    "electronics": ("Lumo Pocket Radio", "Lumo Pocket Radio 2", "Arden E-Reader"),
    "clothing": ("Fenwold Raincoat", "Fenwold Mittens", "Sable Linen Scarf"),
    "home_goods": ("Copperleaf Teapot", "Copperleaf Doormat", "Nook Bedside Lamp"),
    "beauty": ("Mirabel Hand Balm", "Mirabel Shaving Soap", "Dewdrop Face Mist"),
    "sports": ("Crestline Frisbee", "Crestline Ski Wax", "Tarn Swim Cap"),
    "books": ("Atlas of Rivers", "Pocket Star Guide", "Winter Fables"),
    "grocery": ("Hillfarm Plum Jam", "Hillfarm Rye Flour", "Saltmarsh Pretzels"),
}
