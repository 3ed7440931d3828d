from hypothesis import settings

# Disable deadlines: a test's first example may load a library or vocabulary, so its timing is not representative.
settings.register_profile("untimed", deadline=None)
settings.load_profile("untimed")
