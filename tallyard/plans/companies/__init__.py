"""Companies: name matching, target segments and the effect of event attendance."""
