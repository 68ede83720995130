SELECT * EXCLUDE (ids) FROM flat_phases WHERE npatterns = 1
