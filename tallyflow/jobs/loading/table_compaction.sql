FROM corrections
