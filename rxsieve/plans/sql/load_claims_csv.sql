-- Going through files changes nothing about the rows.
${conform_claims}
