SELECT DISTINCT subject, event FROM corrections WHERE kind = 'withdraw'
